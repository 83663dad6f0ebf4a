"""Corpus preprocessing for language model training. The rest of reelmood does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need reelmood installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
