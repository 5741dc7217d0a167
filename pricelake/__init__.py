"""Load, clean, maintain and analyse market prices with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialised with their tasks.
# Executors need numpy, pandas and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
