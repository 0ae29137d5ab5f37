"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, tables)``, where ``tables`` is the directory containing
``station_snapshots.parquet`` and the other tables in `dockflow.schemas.TABLE_SCHEMAS`. Queries run
operators and jobs with their default settings and write any output to a new directory under
``spark.checkpoint.dir``.

The ``*_sql`` module next to each topic module provides unoptimized reference implementations in
plain DuckDB SQL. The tests compare the query results against them.
"""
