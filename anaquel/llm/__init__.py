"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take documents as rows with ``doc_id`` and ``text`` columns. A *word* is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return. Null text is treated as an empty string. Other
columns are ignored or passed through unchanged, regardless of their names.

Where words and passages are compared by 64-bit hash, the collision probability is 1 in 2**64 per distinct pair.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
