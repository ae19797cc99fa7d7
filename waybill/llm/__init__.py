"""Prepare text corpora and embeddings for language model training.

Document tables have ``doc_id`` (long) and ``text`` columns; vector tables have ``vec_id`` (long) and
``embedding``. Operators that return documents pass all other columns through. Output columns overwrite
input columns of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
