"""Real-time shop analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions, so batch backfills and Structured Streaming jobs share them.
"""

__version__ = "0.1.0"
