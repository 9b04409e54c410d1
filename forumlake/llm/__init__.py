"""Operators that prepare text, web pages and embeddings as training data for language models.

Nothing else in the library imports this package. All its operators share two conventions:

- Operators that add columns preserve every input row and column. An input column with the same
  name as an output column is overwritten; no other names are reserved.
- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
