"""Text preprocessing for language model training: filtering, deduplication, redaction, scoring and mixing.

A corpus is a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- metric functions return one row per input row, including duplicates and rows with null IDs, and ignore extra
  columns regardless of their names;
- filter and transform functions preserve the input columns and keep `n_chars` up to date if present;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
