"""Predefined jobs and queries that connect sources to operators.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. ``sf_dir`` is the source directory
described in ``fareledger.sources.tables``. Queries that write tables use a new scratch directory,
and access a real warehouse only when passed its ``database``.

Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL. These reference queries are
written for clarity rather than scale, and the tests compare the Spark results against them.
"""
