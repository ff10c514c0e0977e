"""Operators that prepare a text corpus for language model training.

All operators follow these conventions and document any additional edge cases:

* Documents have an integer ``doc_id`` and a ``text`` column. Other columns are read only where
  the operator says so, so extra columns may have any name.
* Null text is treated as empty, and long texts are never truncated.
* Reports have one row per input row, so duplicate rows are reported once per occurrence.
  A null ``doc_id`` is reported as null and ranks last when choosing between ids.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle Python functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
