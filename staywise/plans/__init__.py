"""Runnable queries and jobs.

Each takes a session and a ``source`` directory of tables and returns a DataFrame. Jobs that publish
results also take an ``output`` location, which defaults to a new scratch directory.
Modules ending in ``_sql`` contain the equivalent DuckDB SQL queries, used by the tests.
"""
