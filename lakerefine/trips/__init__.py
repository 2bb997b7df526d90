"""Taxi trip queries built on the library.

Every public query takes a Spark session and a directory containing the trip tables as
``<name>.parquet``, and returns a DataFrame. Queries that write tables use a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with the equivalent DuckDB
SQL, which the tests use to verify the results.
"""
