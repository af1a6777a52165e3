"""tillroll: batch retail analytics on Spark.

Cleans delimited retail extracts against declared schemas, loads them into a
star schema of Parquet tables with constraint checks and a reject log, and
builds and refreshes a weekly sales aggregate over a fiscal calendar.
"""

__version__ = "0.1.0"
