"""Text quality scores from random-indexing word vectors and a small neural network.

Every word bucket has a fixed sparse random vector.  A word's own vector is the sum of the random
vectors of its neighbours over all texts, so words used alike get similar vectors.  A text is
the mean and the spread of its words' vectors and a few figures about its shape.  A two-layer
network learns from labelled texts, and a temperature fitted on others makes its scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.byte_bpe import _chunks, _strings
from crowdtally.llm.hashing import slice_hashes
from crowdtally.llm.tables import hash_sample, load, stored, texts

BUCKETS = 1 << 13       # hashed vocabulary
DIMENSIONS = 24
REACH = 2               # neighbours on each side
SHAPE_FIGURES = 4
MAX_TRAINING_ROWS = 20_000  # labelled texts that the network is fitted on, chosen by a hash of the id
HIDDEN = 24
EPOCHS = 400
HOLDOUT_FOLDS = 5
THRESHOLD = 0.3


class WordBuckets:
    """Splits texts into runs of letters, digits or other characters and hashes each run."""

    def __init__(self) -> None:
        self.kind = np.full(256, 2, np.uint8)  # letters, also all bytes of non-ASCII characters
        self.kind[:128] = [0 if chr(c).isspace() else 1 if chr(c).isdigit() else 2 if chr(c).isalpha() else 3 for c in range(128)]

    def __call__(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket and byte length of each run, and for each text where its runs begin and end."""
        encoded = [t.encode() for t in batch]
        data = b"\n".join(encoded).lower() + b"\n"
        kinds = self.kind[np.frombuffer(data, np.uint8)]
        starts = np.flatnonzero(np.diff(kinds, prepend=np.uint8(9)))
        ends = np.append(starts[1:], len(data))
        word = kinds[starts] > 0
        starts, ends = starts[word], ends[word]
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in encoded)]))
        return (slice_hashes(data, starts, ends) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), ends - starts, bounds


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, from the neighbours of every word of all texts.

    Each task adds up a table of fixed size; Spark sums the tables.  The driver gets ``BUCKETS`` rows.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of = WordBuckets()
        rng = np.random.default_rng(11)
        plus, minus = rng.integers(0, DIMENSIONS, (2, BUCKETS))
        total = np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for batch in batches:
            for chunk in _chunks(_strings(batch.column(0))):
                words, _, bounds = buckets_of(chunk)
                text = np.repeat(np.arange(len(chunk)), np.diff(bounds))
                for distance in range(1, REACH + 1):
                    near = text[distance:] == text[:-distance]
                    a, b = words[:-distance][near], words[distance:][near]
                    for word, neighbour in ((a, b), (b, a)):
                        total += np.bincount(word * DIMENSIONS + plus[neighbour], minlength=len(total))
                        total -= np.bincount(word * DIMENSIONS + minus[neighbour], minlength=len(total))
        table = total.reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, i]) for i in range(DIMENSIONS))], ["bucket", *names])

    sums = (texts(docs).select("text").mapInArrow(add_up, "bucket long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)))
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for row in sums.collect():
        table[row[0]] = row[1:]
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled_documents(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features) of every whole text; a text without words has zeros."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of = WordBuckets()
        for batch in batches:
            done = 0
            for chunk in _chunks(_strings(batch.column(1))):
                words, sizes, bounds = buckets_of(chunk)
                features = np.zeros((len(chunk), 2 * DIMENSIONS + SHAPE_FIGURES), np.float32)
                for row, a, b in zip(features, bounds[:-1].tolist(), bounds[1:].tolist()):
                    if a < b:
                        own = vectors[words[a:b]]
                        row[:DIMENSIONS], row[DIMENSIONS:-SHAPE_FIGURES] = own.mean(axis=0), own.std(axis=0)
                        row[-SHAPE_FIGURES:] = (np.log(b - a), len(np.unique(words[a:b])) / (b - a),
                                                np.log(sizes[a:b].mean()), np.log(sizes[a:b].max()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(chunk)), pa.array(list(features), pa.list_(pa.float32()))],
                                                 ["doc_id", "features"])
                done += len(chunk)

    source = texts(docs)
    return source.mapInArrow(pool, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, features array<float>")


class Network:
    """A two-layer network with standardised inputs and a temperature for its output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 5) -> None:
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        rng = np.random.default_rng(seed)
        rate = np.clip(y.mean(), 0.01, 0.99)
        self.weights = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
                        rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.array(np.log(rate / (1 - rate)))]
        self._fit((x - self.mean) / self.scale, y)

    def _fit(self, x: np.ndarray, y: np.ndarray, step: float = 0.01, decay: float = 1e-3) -> None:
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for t in range(1, EPOCHS + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - y) / len(y)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [x.T @ back + decay * w1, back.sum(axis=0), hidden.T @ error + decay * w2, error.sum()]
            for i, g in enumerate(slopes):  # Adam
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g**2
                self.weights[i] = self.weights[i] - step * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature with the highest likelihood for texts that were not fitted."""
        logits = self.logits(x)
        losses = {t: np.mean(np.logaddexp(0, np.where(y == 1, -logits, logits) / t)) for t in np.geomspace(0.25, 8, 61)}
        self.temperature = min(losses, key=losses.get)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fold() -> Column:
    """Fold 0 is held out, fold 1 sets the temperature, the others fit the network."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_FOLDS


def score_documents(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every whole text.

    ``score`` is the probability of label 1.  At most ``max_training_rows`` labelled texts outside
    the held-out fold are used.  Without labels of both kinds every score is the share of label 1,
    or 0.5 without any.
    """
    pooled = stored(pooled_documents(docs, word_vectors(docs)), "pooled-texts")
    labelled = pooled.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").where(fold() != 0)
    labelled = stored(labelled.select("doc_id", "features", "quality"), "labelled-texts")
    sample = hash_sample(labelled, "doc_id", max_training_rows, labelled.count()).select(fold().alias("fold"), "features", "quality").collect()
    y = np.array([r["quality"] for r in sample], float)
    model = None
    if len(set(y.tolist())) == 2:
        x, tuning = np.array([r["features"] for r in sample], float), np.array([r["fold"] == 1 for r in sample])
        if len(set(y[~tuning].tolist())) < 2:
            tuning[:] = False
        model = Network(x[~tuning], y[~tuning])
        if tuning.any():
            model.calibrate(x[tuning], y[tuning])
    constant = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
            scores = model(x) if model else np.full(batch.num_rows, constant)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = pooled.mapInArrow(score, f"doc_id {pooled.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by the quality labels outside the held-out fold."""
    return score_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
