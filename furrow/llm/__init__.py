"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``; additional columns are allowed. Columns added by an
operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
