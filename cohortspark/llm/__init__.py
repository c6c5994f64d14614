"""Operators that prepare text for training language models: cleaning, de-duplication, packing and archives."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
