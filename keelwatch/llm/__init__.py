"""Operators that prepare a text corpus for training a language model.

All but `vector_codes` take a DataFrame of documents with an integer `doc_id` and a string `text`.
Unless documented otherwise:

- every row is a document and gets its own result, even if its id is null or duplicated;
- null text is treated as an empty string;
- each text is processed in full by a single task, which needs many times its size in memory;
- an empty input returns an empty result with the usual schema;
- other columns may have any name. They are ignored, or passed through unchanged by operators that
  return their input.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
