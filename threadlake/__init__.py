"""Turn captured question-and-answer pages into analysis-ready tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run in tasks by value, so the package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
