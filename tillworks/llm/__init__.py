"""Prepare a text corpus for language model training: filter, deduplicate, tokenise and pack.

Text operators take a DataFrame with an integer `doc_id` column and a `text` column. Null text is
treated as an empty string, and empty input produces empty output. Operators that add columns
overwrite input columns of the same name and pass the others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
