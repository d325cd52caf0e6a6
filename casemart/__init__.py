"""A Spark lakehouse that loads citizen case CSV files into a star schema and builds reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with the job and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
