"""Predefined queries: functions that take `(spark, folder)` and return one DataFrame.

`folder` holds the tables, as `<name>.parquet` or as a warehouse, and is never modified. A query
that runs a job does so on a scratch branch of the folder and returns what the job wrote there,
which makes it a full dry run of that job.
"""
