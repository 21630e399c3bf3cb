"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite existing columns
of the same name and preserve all others, whatever their names. Null text is treated as an empty string.
"""

from pyspark import cloudpickle

import trailhouse

# Pickle the package by value so that its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(trailhouse)
