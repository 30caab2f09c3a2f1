"""Batch jobs.

Each job takes a SparkSession and a ``source`` directory and returns its result as a DataFrame.
Jobs that write also take an ``output`` location, where each run publishes a new version. The
``*_sql`` modules provide equivalent DuckDB queries, which the tests compare against the jobs.
"""
