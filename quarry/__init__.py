"""quarry: a PySpark-native analytics library for tables, text, link graphs and streams.

Every operator is a plain function from DataFrames to a DataFrame, written with
Spark SQL, Spark ML and Structured Streaming so that Catalyst plans it and the
work is spread over the cluster.  The ``plans`` package binds the operators to
named tables in a folder and is what the command line and schedulers call.
"""

__version__ = "0.1.0"
