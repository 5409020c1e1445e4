"""Named queries. Each takes a SparkSession and a snapshot directory, and returns a DataFrame.

Queries that represent a write or streaming job run it against a scratch store, so the snapshot is
never modified. Where the result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the
query provides an independent DuckDB reference implementation; the tests compare the two.
"""
