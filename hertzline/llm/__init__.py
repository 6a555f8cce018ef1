"""Operators that prepare a corpus of documents for training language models.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null
text is treated as empty, duplicate rows are treated as separate documents, empty input produces
empty output, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
