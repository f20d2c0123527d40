"""Built-in queries. Each takes a SparkSession and the directory containing the feeds, and returns a DataFrame.

Queries that run a job use a new directory under ``spark.checkpoint.dir`` and return the output written
there. To persist a job's output, call it from :mod:`trendmart.jobs` or :mod:`trendmart.streaming` with your
own paths. The ``sql`` directory contains reference implementations of most queries in plain DuckDB SQL.
"""
