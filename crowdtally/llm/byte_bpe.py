"""Byte-level BPE: encode whole texts to token ids and decode them, in numpy batches.

A batch of texts becomes one array of code points.  Each code point has a class (letter, number,
space, ...), and each class is a transition function of a small automaton.  Function composition
is associative, so the automaton's state before every character comes from a blocked prefix scan
over a precomputed composition table instead of a regular expression.  States and classes give the
word boundaries; each distinct word is merged once and looked up afterwards.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.hashing import slice_hashes
from crowdtally.llm.tables import load, texts, tokenizer_file

# Character classes.  SHORT and LONG are apostrophes followed by a contraction of one or two letters.
LETTER, NUMBER, OTHER, SPACE, BLANK, SHORT, LONG, RESET = range(8)
# States: what the last character belongs to.  ONE_LEFT and TWO_LEFT are inside a contraction.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, IN_BLANK, ONE_LEFT, TWO_LEFT, CONTRACTED = range(9)

ONE_LETTER_CONTRACTIONS = "stmd"
TWO_LETTER_CONTRACTIONS = ("re", "ve", "ll")

CHUNK_CHARS = 200_000
ENCODED_CHARS = 500_000  # encoding needs less memory for a character than other work on texts
MAX_KNOWN_WORDS = 500_000
NO_RANK = np.int32(2**31 - 1)


def _step(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: CONTRACTED}.get(state, IN_LETTERS)
    if kind in (SHORT, LONG):
        if state in (IN_OTHER, IN_SPACE):  # the apostrophe belongs to a run of other characters
            return IN_OTHER
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return {NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE: IN_SPACE, BLANK: IN_BLANK, RESET: START}[kind]


def _starts_word(state: int, kind: int, last_blank: int) -> bool:
    """Whether a character of class ``kind`` starts a word after ``state``.

    ``last_blank`` is 1 when the next character exists and is not white space: the last white
    space of a run is split off, and a plain space then joins the word that follows.
    """
    if kind == RESET or state == START:
        return True
    if kind in (SPACE, BLANK):
        return state not in (IN_SPACE, IN_BLANK) or bool(last_blank)
    if kind == LETTER:
        return state not in (IN_LETTERS, IN_SPACE, ONE_LEFT, TWO_LEFT)
    return state not in (IN_NUMBERS if kind == NUMBER else IN_OTHER, IN_SPACE)


class WordScanner:
    """Finds word boundaries of many texts at once by composing transition functions."""

    def __init__(self) -> None:
        functions = [tuple(_step(s, k) for s in range(9)) for k in range(8)]
        known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(9)), *functions]))}
        todo = list(known)
        for f in todo:  # close the set under composition; it stays below 256 functions
            for g in functions:
                if (h := tuple(g[s] for s in f)) not in known:
                    known[h] = len(known)
                    todo.append(h)
        everything = list(known)
        self.size = len(everything)
        self.of_class = np.array([known[f] for f in functions], np.uint8)
        self.compose = np.array([known[tuple(g[s] for s in f)] for f in everything for g in everything], np.uint8)
        self.apply = np.array([f[s] for f in everything for s in range(9)], np.uint8)
        self.starts = np.array([_starts_word(s, k, b) for s in range(9) for k in range(8) for b in (0, 1)])
        self.classes = np.full(0x110000, OTHER, np.uint8)
        every = "".join(map(chr, [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, every):
                self.classes[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
        self.classes[0x20] = SPACE

    def _states_before(self, functions: np.ndarray, block: int = 64) -> np.ndarray:
        """The automaton's state before each element, by a blocked scan of compositions."""
        n = len(functions)
        if n <= block:
            state, out = START, np.empty(n, np.uint8)
            for i, f in enumerate(functions.tolist()):
                out[i] = state
                state = self.apply[f * 9 + state]
            return out
        rows = -(-n // block)
        padded = np.zeros(rows * block, np.uint8)  # function 0 is the identity
        padded[:n] = functions
        columns = np.ascontiguousarray(padded.reshape(rows, block).T)
        total = columns[0].copy()
        for column in columns[1:]:
            total = self.compose[total.astype(np.int32) * self.size + column]
        state = self._states_before(total)
        out = np.empty((block, rows), np.uint8)
        for i, column in enumerate(columns):
            out[i] = state
            state = self.apply[column.astype(np.int16) * 9 + state]
        return out.T.reshape(-1)[:n]

    def word_starts(self, points: np.ndarray, resets: np.ndarray) -> np.ndarray:
        """Positions in ``points`` where a word starts.  ``resets`` are separators between texts."""
        kinds = self.classes[points]
        kinds[resets] = RESET
        quotes = np.flatnonzero(points == ord("'"))
        quotes = quotes[quotes + 1 < len(points)]
        after = points[quotes + 1]
        kinds[quotes[np.isin(after, [ord(c) for c in ONE_LETTER_CONTRACTIONS])]] = SHORT
        quotes, after = quotes[quotes + 2 < len(points)], after[:np.count_nonzero(quotes + 2 < len(points))]
        for a, b in TWO_LETTER_CONTRACTIONS:
            kinds[quotes[(after == ord(a)) & (points[quotes + 2] == ord(b))]] = LONG
        kinds[resets] = RESET
        states = self._states_before(self.of_class[kinds])
        word_next = np.zeros(len(kinds), np.uint8)
        word_next[:-1] = (kinds[1:] != SPACE) & (kinds[1:] != BLANK) & (kinds[1:] != RESET)
        return np.flatnonzero(self.starts[(states.astype(np.int16) * 8 + kinds) * 2 + word_next])


class PairMerger:
    """Merges the bytes of words by the ranks of a vocabulary, many words of one length at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        keys, values = np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32)
        self.levels = []
        while len(keys):  # pairs that share a slot go on to the next, smaller hash table
            slots = self._slot(keys, bits := max(8, int(len(keys) * 4).bit_length()))
            table = np.full(1 << bits, np.uint64(2**64 - 1)), np.full(1 << bits, NO_RANK)
            table[0][slots], table[1][slots] = keys, values
            lost = table[0][slots] != keys
            self.levels.append((bits, *table))
            keys, values = keys[lost], values[lost]

    @staticmethod
    def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, which is also the id, of each merged pair; ``NO_RANK`` where it is no token."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        out = np.full(keys.shape, NO_RANK)
        for bits, table, values in self.levels:
            slots = self._slot(keys, bits)
            np.copyto(out, values[slots], where=table[slots] == keys)
        return out

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(words)
        lengths = np.array([len(w) for w in words])
        for n in np.unique(lengths):
            of = np.flatnonzero(lengths == n)
            if n > 48:
                for i in of:
                    out[i] = self._merge_long(words[i])
                continue
            ids = self.bytes[np.frombuffer(b"".join([words[i] for i in of]), np.uint8).reshape(-1, n)]
            self._merge_equal(ids, of, out)
        return out

    def _merge_equal(self, ids: np.ndarray, of: np.ndarray, out: list[list[int]]) -> None:
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = ranks.min(axis=1, initial=NO_RANK)
            done = best == NO_RANK
            if done.any():
                for i, row in zip(of[done].tolist(), ids[done].tolist(), strict=True):
                    out[i] = row
                ids, ranks, of, best = ids[~done], ranks[~done], of[~done], best[~done]
                if not len(ids):
                    return
            rows, at = np.arange(len(ids)), ranks.argmin(axis=1)
            columns = np.arange(ids.shape[1] - 1)[None, :]
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ids[rows, at] = best
            columns = columns[:, :-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for side in (at - 1, at):  # only the pairs beside the new token change
                ok = (side >= 0) & (side < ranks.shape[1])
                ranks[rows[ok], side[ok]] = self.rank(ids[rows[ok], side[ok]], ids[rows[ok], side[ok] + 1])

    def _merge_long(self, word: bytes) -> list[int]:
        """One long word with a heap, so that time stays near-linear in its length."""
        first = self.bytes[np.frombuffer(word, np.uint8)]
        ids, n = first.tolist(), len(first)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(self.rank(first[:-1], first[1:]).tolist()) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r = int(self.rank(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if r != NO_RANK:
                        heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]


class TextEncoder:
    """Encodes texts word by word; each distinct word goes to ``merge`` once while it is known."""

    def __init__(self, merge: Callable[[list[bytes]], list[list[int]]]) -> None:
        self.scanner, self.merge = WordScanner(), merge
        self._forget()

    def _forget(self) -> None:
        """Known words by ascending hash, and where the ids of each begin and how many there are."""
        self.words, self.begins, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes], at: np.ndarray) -> None:
        """Add words, whose ascending ``hashes`` go in at positions ``at``."""
        merged = self.merge(words)
        lengths = np.fromiter(map(len, merged), np.int64, len(merged))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(merged), np.int32, int(lengths.sum()))])
        self.words, self.begins, self.lengths = (np.insert(old, at, new) for old, new in (
            (self.words, hashes), (self.begins, begins), (self.lengths, lengths)))

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        ids, ends, done = [], [], 0
        for chunk in _chunks(batch, ENCODED_CHARS):
            a, b = self._encode_chunk(chunk)
            ids.append(a)
            ends.append(b + done)
            done += len(a)
        return (np.concatenate(ids), np.concatenate(ends)) if ids else (np.empty(0, np.int32), np.empty(0, np.int64))

    def _encode_chunk(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > MAX_KNOWN_WORDS:
            self._forget()
        joined = "\n".join(batch) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        resets = np.cumsum([len(t) + 1 for t in batch]) - 1
        starts = self.scanner.word_starts(points, resets)
        width = np.ones(len(points), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            width += points >= least
        at = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])[np.append(starts, len(points))]
        data = joined.encode()
        hashes, first, word = np.unique(slice_hashes(data, at[:-1], at[1:]), return_index=True, return_inverse=True)
        place = np.searchsorted(self.words, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.words)
        new[inside] = self.words[place[inside]] != hashes[inside]
        if new.any():
            self._learn(hashes[new], [data[a:b] for a, b in zip(at[first[new]].tolist(), at[first[new] + 1].tolist())], place[new])
            place += np.cumsum(new) - new
        lengths, begins = self.lengths[place][word], self.begins[place][word]
        separators = np.searchsorted(starts, resets)  # each separator is a word of its own
        lengths[separators] = 0
        total = np.cumsum(lengths)
        ids = self.ids[np.repeat(begins - (total - lengths), lengths) + np.arange(total[-1])]
        return ids, total[separators]


def _strings(column: pa.Array) -> Iterator[str]:
    """The texts of a column one by one, so that a batch of long ones is never held as Python strings."""
    return (text.as_py() for text in column)


def _chunks(batch: Iterable[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters, to bound the arrays of one step."""
    chunk, size = [], 0
    for text in batch:
        chunk.append(text)
        size += len(text)
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def library_merge(path: str) -> Callable[[list[bytes]], list[list[int]]]:
    """Token ids of single words by the BPE model of a ``tokenizers`` file with a byte-level alphabet."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path).model
    # The printable stand-in of each byte in byte-level vocabularies.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def merge(words: list[bytes]) -> list[list[int]]:
        joined = b"".join(words).decode("latin-1").translate(letters)
        ends = list(itertools.accumulate(map(len, words), initial=0))
        return [[t.id for t in model.tokenize(joined[a:b])] for a, b in zip(ends, ends[1:])]

    return merge


def library_encoder(path: str) -> TextEncoder:
    """Encoder for a ``tokenizers`` file, kept with the words it knows for later tasks of the same Python worker.

    Functions of this package reach a worker anew with each task, so it is kept beside the worker's modules.
    """
    kept = sys.modules.setdefault("crowdtally_encoders", ModuleType("crowdtally_encoders")).__dict__
    if path not in kept:
        kept[path] = TextEncoder(library_merge(path))
    return kept[path]


def _open(path: str) -> list[bytes]:
    with open(path, "rb") as file:
        return file.read().splitlines()


def _encode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    ranks = read_ranks(_open(ranks_path))
    sizes = np.zeros(max(ranks.values()) + 1, np.uint32)
    sizes[list(ranks.values())] = [len(t) for t in ranks]
    encoder = TextEncoder(PairMerger(ranks))
    for batch in batches:
        keys, done = batch.column(0), 0
        for chunk in _chunks(_strings(batch.column(1)), ENCODED_CHARS):
            ids, ends = encoder.encode(chunk)
            starts = np.concatenate([[0], ends[:-1]]).tolist()
            spans = list(zip(starts, ends.tolist()))
            ids = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                keys.slice(done, len(chunk)), pa.array([b - a for a, b in spans], pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([np.cumsum(sizes[ids[a:b]], dtype="<u4").tobytes() for a, b in spans], pa.binary()),
            ], ["doc_id", "n_tokens", "token_ids", "token_ends"])
            done += len(chunk)


def _decode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    by_id = {r: t for t, r in read_ranks(_open(ranks_path)).items()}
    vocabulary = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    data = np.frombuffer(b"".join(vocabulary), np.uint8)
    begins = np.cumsum([0, *map(len, vocabulary)])[:-1]
    for batch in batches:
        decoded = []
        for ids, ends in zip(batch.column("token_ids"), batch.column("token_ends")):
            ids, ends = np.frombuffer(ids.as_buffer(), "<u4"), np.frombuffer(ends.as_buffer(), "<u4").astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            decoded.append(data[np.repeat(begins[ids] - starts, ends - starts) + np.arange(ends[-1] if len(ends) else 0)].tobytes())
        columns = [batch.column(c) for c in ("doc_id", "n_tokens", "token_ids")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(decoded, pa.binary())], ["doc_id", "n_tokens", "token_ids", "decoded"])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text: (doc_id, n_tokens, token_ids, token_ends).

    ``token_ids`` holds the ids and ``token_ends`` the byte offset in the text where each token
    ends, both as little-endian unsigned 32-bit integers.  A NULL or empty text has no tokens.
    ``ranks_path`` is a ``.tiktoken`` rank file that every executor can read.  Each row is encoded
    on its own, so repeated rows give repeated results and an empty table gives an empty one.
    """
    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(lambda batches: _encode(batches, ranks_path), f"doc_id {kind}, n_tokens long, token_ids binary, token_ends binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes of every encoded text: (doc_id, n_tokens, token_ids, decoded).

    The kept offsets say how many bytes each token gives, so a whole text is one gather from the
    vocabulary's bytes.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(lambda batches: _decode(batches, ranks_path), f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one go, a few texts at a time, so that no large batch of ids is held."""
    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(lambda batches: _decode(_encode(batches, ranks_path), ranks_path), f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")


def run_token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes show both are right."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    decoded = round_trip(load(spark, data_dir, "documents"), ranks_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
