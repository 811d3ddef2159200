"""linesift: batch and streaming analytics over raw log lines on Spark.

The library turns delimited and URL log lines into typed rows, counts and
ranks keys overall and per group, geolocates IPv4 hits against a table of
address ranges with a binned range join, and moves tables between Parquet,
text, CSV, JSON and JDBC. Every job is a function from DataFrames (or paths)
to a DataFrame, planned by Catalyst.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
