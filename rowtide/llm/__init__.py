"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- The output has one row per input row: duplicates are preserved and empty input gives empty output.
- Null text is treated as an empty string, and text is never truncated.
- A null `doc_id` is passed through like any other value.
- Other columns are ignored, regardless of their names.
- The output's `doc_key` identifies the document, for use in `corpus.exclude_documents` and joins.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
