"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
