"""Streaming jobs.

Each job takes a session, a ``source`` directory and an ``output`` location. It processes the files
that have arrived since its last run for that output, publishes one version per micro-batch, and
returns the resulting table. ``results_sql`` defines the expected tables in DuckDB SQL for tests.
"""
