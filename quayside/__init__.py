"""Quayside: outbound-logistics analytics on Spark.

Given orders, a freight tariff and warehouse rules, it enumerates and prices every feasible route, assigns each order
to its cheapest route with remaining warehouse capacity, explains unassigned orders and publishes the results
as a star schema behind a data quality gate.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
