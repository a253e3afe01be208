"""Prepare text corpora for language-model training: identify, score, deduplicate, decontaminate and encode.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
return one row per input row and preserve all input columns, overwriting any that share an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
