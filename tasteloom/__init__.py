"""Rating analytics and matrix-factorization recommendations as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with each task. Executors
# then need NumPy and PyArrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
