"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also accept a
``root``, which defaults to a temporary directory kept for the lifetime of the application.
The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, used by the tests.
"""
