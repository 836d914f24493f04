"""Operators that turn a crawl of documents into training data.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``) and the job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package reach the Python workers by value, so that workers need
# only the libraries it uses, not the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
