"""Climate reports, kernel forecasts and ML models for weather-station archives on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with the tasks that use them. Executors then
# need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
