"""Jobs over named tables in a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` and returns its result without collecting it.  Some
modules also hold the same result written as SQL (constants ending in
``_SQL``), which the test suite runs on DuckDB as an independent check.
"""
