"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` over a lake or a directory of input tables.

Queries that write tables use a new lake in the cluster's shared directory; the inputs are never modified.
Where a query can be expressed in SQL, its reference statement is defined next to it as ``<NAME>_SQL``. These use
the DuckDB dialect and assume a UTC session and views named after the input tables. The tests compare both results.
"""
