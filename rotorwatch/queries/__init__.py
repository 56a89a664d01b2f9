"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory is treated as read-only. Jobs that write output get a new work directory under
the cluster's shared directory, and streaming jobs are fed by replaying the archived table.
`sql/` holds a DuckDB reference implementation of each query with exact results, used by the tests.
"""
