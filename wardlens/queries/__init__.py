"""Predefined queries. Each is a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the raw tables as `<table>.parquet`, plus the two file tables used by the source file queries.
Queries that run a job write to a new directory under `spark.checkpoint.dir` unless `out_dir` is given.
"""
