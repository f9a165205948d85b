"""Preparing text corpora for training language models.

Quality scoring and rules, URL filters, line and document near-duplicates,
language-model scoring, source mixing, sequence packing, chat rendering and
exact vector search, each as a Spark job over whole tables.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need numpy,
# pandas and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
