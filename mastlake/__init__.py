"""Usage, customer and 5G roll-out analytics for a mobile network, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
