"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator:

- treats null text as an empty string and never truncates its input,
- returns one output row per input row, so duplicates are preserved and empty input produces empty output,
- overwrites any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
