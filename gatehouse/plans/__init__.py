"""Predefined queries: functions of `(spark, data_dir)` that run an operator or job on a directory of tables.

Each query supplies fixed operator parameters, and jobs write to a new path in the shared scratch directory.
Where a result can be expressed in SQL, a `*_SQL` constant next to the function provides a simple reference
implementation for DuckDB with its time zone set to UTC. The tests compare each query with its reference SQL.
"""
