"""Radio-network quality analytics on Spark: star schema, reports, models and streams."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
