"""Named queries over a directory of stored tables.

Each query takes the SparkSession and that directory and returns a DataFrame. Queries that run a job
give it a new site in the cluster's shared directory and return the job's output. The ``*_sql``
modules define equivalent queries in DuckDB SQL for independent verification.
"""
