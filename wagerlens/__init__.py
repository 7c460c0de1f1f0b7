"""wagerlens: sports-betting analytics on Spark.

Every operator is a function from DataFrames (and plain parameters) to a
lazy DataFrame. Batch jobs in :mod:`wagerlens.plans` chain them, and
:mod:`wagerlens.streaming` keeps a few of them current over a bet stream.
"""

__version__ = "0.1.0"
