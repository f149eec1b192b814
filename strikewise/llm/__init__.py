"""Operators that turn raw text corpora into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
