"""The documents that match each search text best, found exactly with two trees.

Search texts and documents both stand in binary trees.  Every node holds, for each term, the largest
weight below it, so the product of two nodes is a bound on every score between them.  Where it stays
under the weakest score that the node's search texts have found so far, the whole batch of documents
is passed over for all of them.  Scores of the rest are computed in full, in integers.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.llm.tables import load, stored, workspace

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8, all bytes from 0x80 on belong to letters beyond ASCII
BEST = 10
LENGTH_PERCENT = 75      # how much of a document's score depends on its length
SCALE = 1_000_000_000
LEAF_DOCUMENTS = 32
MAX_CELLS = 4_000_000    # of one table of term maxima
BLOCK_ITEMS = 500        # search texts that go through the documents together, and their terms
BLOCK_TERMS = 20_000
SEED_SHARE = 16          # one document in so many is searched first, for a start on the weakest scores


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, with repeats."""
    return TERM.findall((text or "").encode().lower())


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Search texts with their terms, in blocks of bounded size; those without terms are left out."""
    block, vocabulary = [], set()
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        if terms := Counter(terms_of(text)):
            if block and (len(block) == BLOCK_ITEMS or len(vocabulary | terms.keys()) > BLOCK_TERMS):
                yield block
                block, vocabulary = [], set()
            block.append((item_id, terms))
            vocabulary |= terms.keys()
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every whole text with a term: ``n`` terms, of which those in ``vocabulary`` are counted."""
    source = docs.select("doc_id", "text").where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                there = Counter(words := terms_of(text.as_py()))
                known = there.keys() & vocabulary.keys()
                sizes.append(len(words))
                terms.append([vocabulary[t] for t in known])
                counts.append([there[t] for t in known])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                                             ["doc_id", "n", "terms", "counts"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<long>").where("n > 0")


def levels(leaves: np.ndarray) -> list[np.ndarray]:
    """Term maxima of a binary tree over rows, from the root (one row) down to ``leaves``."""
    tree = [leaves]
    while len(tree[-1]) > 1:
        tree.append(np.maximum.reduceat(tree[-1], np.arange(0, len(tree[-1]), 2)))
    return tree[::-1]


class ItemTree:
    """The search texts of one block: weights by term, and the tree over them."""

    def __init__(self, items: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray) -> None:
        table = np.zeros((len(items), len(vocabulary)), np.int64)
        for row, terms in zip(table, items, strict=True):
            for term, n in terms.items():
                row[vocabulary[term]] = n * weights[vocabulary[term]]
        self.order = np.argsort(table.argmax(axis=1), kind="stable")  # neighbours share their weightiest term
        table = table[self.order]
        # Doubles hold these sums exactly up to 2^53, and their products are much faster.
        exact = int(table.sum(axis=1).max()) * (SCALE // 1000) < 2**53
        self.tree, self.kind = levels(table.astype(np.float64) if exact else table), np.float64 if exact else np.int64


class Search:
    """Keeps the best documents of each search text while batches of documents pass by."""

    def __init__(self, items: ItemTree, floor: np.ndarray, n_docs: int, all_terms: int, best: int) -> None:
        self.items, self.n_docs, self.all_terms, self.best = items, n_docs, all_terms, best
        self.floor = np.maximum(floor[items.order], 1)
        self.scores = np.zeros((len(floor), best), np.int64)
        self.ids = np.zeros((len(floor), best), np.int64)

    def weakest(self) -> np.ndarray:
        """For each search text, the least score that can still count."""
        return np.maximum(self.floor, self.scores[:, -1])

    def add(self, ids: np.ndarray, n: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search a batch of documents; document i has the terms from ``bounds[i]`` to ``bounds[i + 1]``."""
        lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.n_docs // self.all_terms
        of = np.repeat(np.arange(len(ids)), np.diff(bounds))
        worth = SCALE * counts // (1000 * counts + 8 * lengths[of])
        width = self.items.tree[-1].shape[1]
        # Documents with the same weighty term become neighbours.
        heavy = self.items.tree[0][0]
        first = np.full(len(ids), width)
        by_weight = np.argsort(heavy[terms], kind="stable")
        first[of[by_weight]] = terms[by_weight]
        order = np.argsort(first, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        rows = place[of]
        sort = np.argsort(rows, kind="stable")
        rows, terms, worth = rows[sort], terms[sort], worth[sort]
        step = LEAF_DOCUMENTS * max(1, MAX_CELLS // width)
        for start in range(0, len(ids), step):
            a, b = np.searchsorted(rows, [start, start + step])
            self._search_tree(ids[order[start:start + step]], rows[a:b] - start, terms[a:b], worth[a:b])

    def _search_tree(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, worth: np.ndarray) -> None:
        items, kind = self.items.tree, self.items.kind
        leaves = np.zeros((-(-len(ids) // LEAF_DOCUMENTS), items[-1].shape[1]), kind)
        np.maximum.at(leaves, (rows // LEAF_DOCUMENTS, terms), worth)
        documents = levels(leaves)
        weakest = [self.weakest()]
        while len(weakest[-1]) > 1:
            weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), 2)))
        weakest = weakest[::-1]
        bounds = open_pairs = None
        for depth in range(max(len(items), len(documents))):
            q, d = min(depth, len(items) - 1), min(depth, len(documents) - 1)
            if open_pairs is None:
                open_pairs = np.ones((1, 1), bool)
            else:  # the children of the pairs that are left
                if depth < len(items):
                    open_pairs = np.repeat(open_pairs, 2, axis=0)[:len(items[q])]
                if depth < len(documents):
                    open_pairs = np.repeat(open_pairs, 2, axis=1)[:, :len(documents[d])]
            some = np.ix_(open_pairs.any(axis=1), open_pairs.any(axis=0))
            bounds = np.zeros(open_pairs.shape, kind)
            bounds[some] = items[q][some[0][:, 0]] @ documents[d][some[1][0]].T
            open_pairs &= bounds >= weakest[q][:, None]
            if not open_pairs.any():
                return
        for leaf in np.argsort(-bounds.max(axis=0, initial=0, where=open_pairs), kind="stable").tolist():
            asked = np.flatnonzero(open_pairs[:, leaf] & (bounds[:, leaf] >= self.weakest()))
            if len(asked):
                start = leaf * LEAF_DOCUMENTS
                a, b = np.searchsorted(rows, [start, start + LEAF_DOCUMENTS])
                self._score(asked, ids[start:start + LEAF_DOCUMENTS], rows[a:b] - start, terms[a:b], worth[a:b])

    def _score(self, asked: np.ndarray, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, worth: np.ndarray) -> None:
        used, column = np.unique(terms, return_inverse=True)
        table = np.zeros((len(ids), len(used)), self.items.kind)
        table[rows, column] = worth
        scores = (self.items.tree[-1][np.ix_(asked, used)] @ table.T).astype(np.int64)
        better = (scores >= self.weakest()[asked][:, None]).any(axis=1)
        asked, scores = asked[better], scores[better]
        scores = np.concatenate([self.scores[asked], scores], axis=1)
        ids = np.concatenate([self.ids[asked], np.broadcast_to(ids, (len(asked), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.best]
        self.scores[asked], self.ids[asked] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search text, document and score of all that may be among the best."""
        item, place = np.nonzero(self.scores >= self.floor[:, None])
        return self.items.order[item], self.ids[item, place], self.scores[item, place]


def search_counted(counted: DataFrame, items: ItemTree, floor: np.ndarray, n_docs: int, all_terms: int, best: int) -> DataFrame:
    """(item, doc_id, score, rank): the ``best`` documents of each search text, none below its ``floor``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(items, floor, n_docs, all_terms, best)
        for batch in batches:
            if batch.num_rows:
                ids, n, terms, counts = batch.columns
                state.add(ids.to_numpy(), n.to_numpy(), terms.offsets.to_numpy() - terms.offsets[0].as_py(), terms.flatten().to_numpy(), counts.flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([*map(pa.array, state.found())], ["item", "doc_id", "score"])

    found = counted.where("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_block(docs: DataFrame, block: list[tuple[int, Counter]], best: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for one block of search texts."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(itertools.chain.from_iterable(terms for _, terms in block)))}
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the block's terms
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    items = ItemTree([terms for _, terms in block], vocabulary, weights)

    floor = np.zeros(len(block), np.int64)
    some = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(SEED_SHARE)) == 0)
    for row in search_counted(some, items, floor, n_docs, all_terms, best).where(F.col("rank") == best).collect():  # one row for each search text
        floor[row["item"]] = row["score"]
    found = search_counted(counted, items, floor, n_docs, all_terms, best)
    names = spark.createDataFrame([Row(item=i, item_id=item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each search text: (item_id, rank, doc_id, score).

    ``items`` has ``item_id`` and ``text``.  Terms are runs of letters and digits without regard to
    the case of A to Z; a term counts more the fewer documents hold it, more often repeated terms
    count with diminishing returns, and long documents count less.  Ranks start at 1; equal scores
    go to the smaller ``doc_id``.  Documents that share no term with a search text are not returned,
    so NULL or empty texts on either side find nothing.  Documents without an id count in the
    statistics but are not ranked; rows that repeat an id are ranked one by one.
    """
    spark = docs.sparkSession
    with workspace(spark):
        results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        for block in item_blocks(items):
            with workspace(spark):
                results = results.union(stored(search_block(docs, block, best), "found-documents", result=True))
        return stored(results, "ranked-documents", result=True)


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text, to see what the corpus gives away of it."""
    return search_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
