"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as a function of DataFrames, with its own general
interface, and one job of the form ``(spark, data_dir) -> DataFrame`` that applies it
to the whole ``documents``, ``pages`` or ``benchmark`` table of a data folder. Other
parts of starforge do not import this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python on executors travel with their tasks, so executors need
# Spark's Python packages but no installation of this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
