"""Spark jobs that turn stored pages of tabletop-game sites into records, indexes and graphs."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
