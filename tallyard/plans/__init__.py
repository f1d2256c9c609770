"""Named queries that run analyses and jobs against the tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take
an ``output`` directory, which defaults to a new one under the shared directory.

Where a result can be expressed in plain SQL, the ``<NAME>_SQL`` constant next to the function holds
a reference implementation in DuckDB's dialect, not optimized for scale. It defines the expected
result, and the tests validate the query against it.
"""
