"""Operators that prepare large text corpora for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a
folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
