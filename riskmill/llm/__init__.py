"""Operators that prepare a text corpus for training a language model.

They share a few conventions:

- Column names are passed as arguments. An output column overwrites an input column of the same name; other input
  columns never cause name collisions.
- Null text is treated as an empty string, and texts are always processed in full.
- A document is identified by its id and text. Rows that match on both are the same document; null ids sort last.
- All randomness is hash-based, so results are deterministic across reruns and task retries.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
