"""Spark jobs for the football data.

Each job takes a session and the directory of its input tables, and returns a DataFrame. Jobs that
also write files take an ``output_dir``, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``. Modules named ``*_sql`` contain independent reference queries in DuckDB
SQL, which the tests compare with the jobs' results.
"""
