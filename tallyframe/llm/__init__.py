"""Operators that prepare text corpora for language model training.

Input DataFrames have `doc_id` and `text` columns. Executors need NumPy, PyArrow and, for
tokenisation, SentencePiece. This package is pickled by value and shipped with the tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
