"""Hierarchical weekly demand forecasting on Spark.

The package turns a raw weekly store x department sales feed into a clean
panel, builds lag and calendar features, fits a global gradient-boosted
forecaster with MLlib, reconciles forecasts over the chain -> store ->
department hierarchy (bottom-up, top-down, proportional middle-out and
per-series ridge), scores the methods, tests them against each other and
prices their errors as inventory cost.

Every operator is a function from DataFrames to DataFrames; Spark plans and
distributes the work.
"""

__version__ = "0.1.0"
