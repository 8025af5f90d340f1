"""Spark jobs: functions that take a session and a data directory, read the input tables and return a DataFrame.

Jobs that write results put their tables under ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``, and return the written data. The ``.sql`` file next to a job
holds the equivalent DuckDB query, and the tests compare the two results.
"""
