"""Every job and report as a function of ``(spark, data_dir)`` over a folder of Parquet tables.

The folder is treated as read-only. Jobs that write run in a `pricelake.queries.sandbox.Sandbox`
and return the data written there. Most functions have an equivalent DuckDB reference query,
written for readability rather than scale; the tests compare the two results.
"""
