"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``; embeddings are rows with ``vec_id`` and
``embedding``. An operator either adds result columns to its input, replacing columns of the same
names, or reads only the columns it names. Extra input columns therefore never cause conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
