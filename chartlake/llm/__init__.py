"""Preprocess text corpora for language model training.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Each operator reads only the columns it specifies, so other columns can have any name.
``queries`` applies each operator to the tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
