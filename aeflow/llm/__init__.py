"""Operators that prepare text, web pages and vectors as language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with the job, so executors
# need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
