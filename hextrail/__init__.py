"""GPS trip analytics and imputation on Spark: from raw polylines to imputed trips."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run inside tasks are serialized with the task, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
