"""tractml: regression analytics on Spark for tabular survey data.

The library profiles a numeric table, engineers interaction features, splits rows
reproducibly, caps outliers and standardizes with statistics fitted on training rows
only, fits and compares MLlib regressors, tunes them by cross-validation, and saves the
fitted unit for batch and streaming scoring. Every step is a Spark DataFrame job; only
fitted statistics and models reach the driver.
"""

__version__ = "0.1.0"
