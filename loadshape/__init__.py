"""Half-hourly electricity demand forecasting on Spark.

Demand is normalized by the daily peak to give a load shape. Models predict the shape from time of day, calendar
features, peak demand and temperature. The predicted shapes are then scaled by published daily peaks to give a forecast.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
