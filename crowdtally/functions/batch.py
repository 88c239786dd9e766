"""Pandas and Arrow helpers that run inside Spark tasks on Arrow batches.

They are the only Python code on the executors besides the streaming state updates, for the few
steps Spark SQL has no built-in for: Unicode NFKC normalization and a bounded heavy-hitter
summary.  This module imports nothing from the rest of the package and is registered to be
pickled by value, so executors need only pandas and pyarrow, not an installed copy of the
package.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nfkc_series(text: pd.Series) -> pd.Series:
    """Unicode NFKC normal form of each value."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def misra_gries_summaries(counters: int) -> "callable":
    """A ``mapInArrow`` function: the Misra-Gries summary of one partition's tokens.

    Input batches hold one row per line with its tokens in a ``words`` list column (split by
    Spark), so Arrow moves lines, not one row per token.  Each batch's tokens are counted in Arrow
    and merged into a summary of at most ``counters`` entries; whenever it grows past that, the
    (k+1)-th largest counter is subtracted from every counter and the non-positive ones are
    dropped (the mergeable-summary rule).  Each estimate falls short of the partition's true count
    by at most tokens_seen / (counters + 1).  The partition's token total is emitted as one more
    row with a NULL word.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            words = pc.list_flatten(batch.column("words"))
            if len(words) == 0:
                continue
            seen += len(words)
            counted = pc.value_counts(words)
            part = pd.Series(counted.field("counts").to_numpy(zero_copy_only=False),
                             index=counted.field("values").to_pandas())
            summary = summary.add(part, fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        words = pa.array([*summary.index, None], type=pa.string())
        counts = pa.array([*summary.to_numpy().astype("int64").tolist(), seen], type=pa.int64())
        yield pa.RecordBatch.from_arrays([words, counts], names=["word", "n"])

    return summarize
