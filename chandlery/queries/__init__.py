"""Predefined queries over a directory of exported tables and landed feeds, each a Parquet file or directory.

Every query is a function of ``(spark, data_dir)`` with fixed parameters, and also serves as a usage example for
the library. Queries that modify a store run on a scratch copy and return the written data; ``data_dir`` is
never modified. Constants ending in ``_SQL`` hold the equivalent DuckDB queries, and the tests compare the results.
"""
