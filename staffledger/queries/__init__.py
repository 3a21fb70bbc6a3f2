"""Standard queries: each takes a SparkSession and a data directory and returns a DataFrame.

Dates and parameters are fixed to those of the mid-2024 review. Queries that write use a scratch
warehouse in the shared directory, so the input is never modified. Each module's ``*_sql.py``
counterpart holds equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
