"""A Spark warehouse of language-exchange members: crawl, load, validate, match and report."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
