"""Predefined queries over a data directory. Each is a function `(spark, data_dir) -> DataFrame`.

Queries that run a job write its output under the shared checkpoint directory. To keep a job's tables,
call the job directly with an output directory.

The `*_sql` modules contain equivalent queries in plain DuckDB SQL, not optimised for scale. They serve as
readable reference implementations, and the tests check each query against its SQL.
"""
