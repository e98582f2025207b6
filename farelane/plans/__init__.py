"""Named queries over a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job give it a new directory
under `spark.checkpoint.dir` and return its output; call the job directly to choose the directory.

Each query module has a matching `*_sql` module with the equivalent DuckDB SQL, used by the tests.
"""
