"""Batch jobs.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame.
Jobs that also write files accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` contain DuckDB reference queries for the
corresponding job module, which the tests use to verify the jobs' results.
"""
