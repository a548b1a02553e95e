"""Profile tables, prepare features and compare classifiers on Spark.

The library works on DataFrames and ``pyspark.ml``: profiles and reports are
functions that return DataFrames, and everything learned from data (category
vocabularies, scaling bounds, tuned classifiers) is a fitted Spark ML model so
that the same state applies to training rows, test rows and streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
