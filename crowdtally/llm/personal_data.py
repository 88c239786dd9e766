"""Personal data in texts, also where it is disguised, with positions in the original text.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers.  A second look at a
normalised copy of the text finds those written with look-alike letters, spelled digits or words
for "@" and ".".  Each rewriting step is a transducer that keeps the source position of every
character it emits, so what is found in the copy maps back to the source.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.tables import load, spans_as_text, spans_of, texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo", strict=True))
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\u00ad"  # zero-width characters and the soft hyphen
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DOMAIN_ENDINGS = "com|org|net|edu|gov|info|io|co|de|fr|es|uk|nl|it|ca|ch|jp"  # after "at" where no "dot" is spoken

LETTERS = str.maketrans(LOOKALIKES | FULL_WIDTH)
STRANGE = re.compile(f"[{''.join(FULL_WIDTH)}{INVISIBLE}]|[A-Za-z0-9@.][{''.join(LOOKALIKES)}]|[{''.join(LOOKALIKES)}][A-Za-z0-9@.]")
HIDDEN = re.compile(f"[{INVISIBLE}]")
BRACKETED = re.compile(r"\x20?[(\[{<]\x20?(at|dot|@|\.)\x20?[)\]}>]\x20?", re.IGNORECASE)
# What follows "at" or "@": labels with a spoken "dot" among them, or a domain with a common ending.
SPOKEN_DOMAIN = r"[A-Z0-9-]+(?:\.[A-Z0-9-]+)*\x20dot\x20(?:[A-Z0-9-]+(?:\x20dot\x20|\.))*[A-Z]{2,}\b"
SPOKEN_AT = re.compile(rf"\x20(?<=[A-Z0-9]\x20)at\x20(?:{SPOKEN_DOMAIN}|(?:[A-Z0-9-]+\.)+(?:{DOMAIN_ENDINGS})\b)|@(?<=[A-Z0-9._%+-]@){SPOKEN_DOMAIN}", re.IGNORECASE)
# A local part has 64 characters at most, so 31 more dots.
SPOKEN_LOCAL = re.compile(r"(?<=[A-Z0-9])\x20dot\x20(?=[A-Z0-9_%+-][A-Z0-9._%+-]*(?:\x20dot\x20[A-Z0-9._%+-]+){0,31}@)", re.IGNORECASE)
SPOKEN_WORD = re.compile(r"\x20(at|dot)\x20", re.IGNORECASE)
DIGIT_WORD = re.compile(r"\b(?:%s)\b" % "|".join(DIGIT_WORDS), re.IGNORECASE)
SPELLED = re.compile(r"\b(?:plus\x20)?(?:(?:{0}|[0-9])[\x20-]?){{7,}}(?<![\x20-])".format("|".join(DIGIT_WORDS)), re.IGNORECASE)
POINT = re.compile(r"(?:(?<=[0-9])|{1})\x20dot\x20(?=[0-9]|(?:{0})\b)".format("|".join(DIGIT_WORDS), "|".join(rf"(?<=\b{w})" for w in DIGIT_WORDS)), re.IGNORECASE)


def _up_to_255(digits: list[str], gap: str) -> str:
    """Pattern of a number up to 255, given those of the ten digits and of what stands between two."""
    def of(low: int, high: int) -> str:
        return f"(?:{'|'.join(digits[low:high + 1])})"

    any_two = of(0, 9) + gap + of(0, 9)
    return "|".join([of(0, 1) + gap + any_two, gap.join([of(2, 2), of(0, 4), of(0, 9)]), gap.join([of(2, 2), of(5, 5), of(0, 5)]), any_two, of(0, 9)])


# Each number of an IP address in numerals, or digit by digit in words or in numerals.
NUMBER = r"(?:(?<![0-9])0*(?:{0})(?![0-9])|\b(?:{1})\b|(?<![0-9])(?:{2})(?![0-9]))".format(
    _up_to_255([*"0123456789"], ""), _up_to_255([*DIGIT_WORDS], r"[\x20-]?"), _up_to_255([*"0123456789"], r"[\x20-]"))
THREE_POINTS = re.compile(r"\.{0}[^.]*\.{0}[^.]*\.{0}".format(f"(?:[0-9]|{'|'.join(DIGIT_WORDS)})"), re.IGNORECASE)  # a fast first look
SPOKEN_IP = re.compile(rf"{NUMBER}(?:\.{NUMBER}){{3}}", re.IGNORECASE)
SPOKEN_PHONE = re.compile(r"(?:\+|\bplus\x20)(?:{0}|[0-9])(?:[\x20().-]{{0,3}}(?:{0}|[0-9])){{7,14}}(?![A-Z0-9])".format("|".join(DIGIT_WORDS)), re.IGNORECASE)

Span = tuple[str, int, int]


def plain_matches(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping matches of each kind, in the order of ``KINDS``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            yield "email", start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"] if len(m[0]) <= 37 else []
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0:
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()


class Rewritten:
    """A text with, for each character, the start and end of what it stands for in the source."""

    def __init__(self, text: str) -> None:
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, pattern: re.Pattern[str], to: Callable[[re.Match[str]], str]) -> bool:
        """Replace each match by ``to(match)``, whose characters all stand for the whole match."""
        parts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = to(m)
            parts += self.text[done:m.start()], new
            starts += [*self.starts[done:m.start()], *[self.starts[m.start()]] * len(new)]
            ends += [*self.ends[done:m.start()], *[self.ends[m.end() - 1]] * len(new)]
            done = m.end()
        if parts:
            self.text = "".join(parts) + self.text[done:]
            self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]
        return bool(parts)


def _digits(m: re.Match[str]) -> str:
    spelled = DIGIT_WORD.sub(lambda w: DIGIT_WORDS[w[0].lower()], m[0])
    return re.sub(r"(?i)^plus\x20", "+", spelled).replace(" ", "")


def _written(m: re.Match[str]) -> str:
    """A match with its spoken "at" and "dot" as characters."""
    return SPOKEN_WORD.sub(lambda w: "@" if w[1].lower() == "at" else ".", m[0])


class Cover:
    """Tells whether a range lies wholly inside one of many others, in logarithmic time."""

    def __init__(self, spans: Iterable[Span]) -> None:
        spans = sorted((start, end) for _, start, end in spans)
        self.starts, self.ends = [s for s, _ in spans], list(itertools.accumulate((e for _, e in spans), max))

    def __call__(self, start: int, end: int) -> bool:
        i = bisect.bisect_right(self.starts, start)
        return i > 0 and self.ends[i - 1] >= end


def disguised_matches(text: str, known: list[Span]) -> list[Span]:
    """Matches that show only after rewriting; those that lie wholly inside a known span are left out.

    A disguise may leave a part that matches as it stands, such as the end of an address.  The whole
    match is then given beside the known part.
    """
    copy, changed = Rewritten(text), False
    if STRANGE.search(text):
        copy.replace(HIDDEN, lambda m: "")
        copy.text, changed = copy.text.translate(LETTERS), True
    changed |= copy.replace(BRACKETED, lambda m: {"at": "@", "dot": "."}.get(m[1].lower(), m[1]))
    found: list[Span] = []
    lower, spelled = copy.text.lower(), DIGIT_WORD.search(copy.text)
    dot = " dot " in lower
    if dot:
        changed |= copy.replace(POINT, _written)
    if (dot or spelled) and THREE_POINTS.search(copy.text):
        plain = [(s, e) for k, s, e in known if k == "ip"]
        for m in SPOKEN_IP.finditer(copy.text):
            start, end = copy.starts[m.start()], copy.ends[m.end() - 1]
            i = bisect.bisect_left(plain, (start, start))
            if i == len(plain) or plain[i][1] > end:  # else the digits beside a plain address are not part of it
                found.append(("ip", start, end))
    if dot or " at " in lower:
        changed |= copy.replace(SPOKEN_AT, _written)
    if dot:
        changed |= copy.replace(SPOKEN_LOCAL, _written)
    if spelled and ("+" in lower or "plus " in lower):
        found += [("phone", copy.starts[m.start()], copy.ends[m.end() - 1]) for m in SPOKEN_PHONE.finditer(copy.text) if DIGIT_WORD.search(m[0])]
    if spelled:
        changed |= copy.replace(SPELLED, _digits)
    if changed:
        found += [(kind, copy.starts[a], copy.ends[b - 1]) for kind, a, b in plain_matches(copy.text)]
    covered, new = Cover(known), []
    for kind, start, end in sorted(set(found), key=lambda s: (KINDS.index(s[0]), s[1], -s[2])):
        inside = new and new[-1][0] == kind and end <= new[-1][2]  # of one kind, the widest counts
        if not inside and not covered(start, end):
            new.append((kind, start, end))
    return new


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text: (doc_id, base, added), spans as structs (kind, start, end).

    Positions count code points, ends are exclusive.  ``base`` are the plain matches by kind and
    start, ``added`` the disguised ones.  A NULL or empty text has none; rows are handled one by
    one, so repeated rows repeat their result.
    """
    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = [list(plain_matches(text.as_py())) for text in batch.column(1)]
            added = [disguised_matches(text.as_py(), known) for text, known in zip(batch.column(1), base)]
            named = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column], span) for column in (base, added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *named], ["doc_id", "base", "added"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return source.mapInArrow(find, f"doc_id {kind}, base {spans}, added {spans}")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the plain matches, and all spans."""
    found = find_personal_data(load(spark, data_dir, "documents"))
    everything = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    by_kind = F.flatten(F.array(*(spans_of(everything, k) for k in KINDS)))
    return found.select("doc_id", *(F.size(spans_of("base", k)).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(spans_as_text("base").cast("binary"), 256).alias("base_sha256"), spans_as_text(by_kind).alias("spans"))
