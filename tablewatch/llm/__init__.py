"""Prepare a text corpus for training a language model: scan, filter, deduplicate, mix, encode and archive it.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Every operator follows these rules:

* Null text is treated as an empty string, and texts are never truncated.
* ``doc_id`` may be null or duplicated. Operators that annotate documents return one row per input row.
* Empty input produces an empty result with the usual schema.
* Extra input columns never collide with internal columns. One that shares a name with an output column is replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
