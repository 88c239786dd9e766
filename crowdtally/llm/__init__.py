"""Preparing text collections for language-model training: cleaning, de-duplication, tokens, packing.

Every job takes a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``) or, for vectors,
an ``embeddings`` table, and works on whole texts.  Code that runs inside Python tasks is sent to
the executors by value, so they need numpy, pyarrow and the tokenizer libraries, but no installed
copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
