"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables as `<table>.parquet`. Queries that run a job or a stream write
to a new path under the shared directory; call the job directly to choose its output path.

Each module has a companion `*_sql` module with reference implementations in DuckDB SQL. The tests
compare their results.
"""
