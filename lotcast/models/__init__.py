"""Model training, backtesting, feature selection, persistence and serving."""

from pyspark import cloudpickle

import lotcast

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(lotcast)
