"""Entry points that run the library's jobs and analyses on the Parquet tables in a data directory.

Every query takes `(spark, data_dir)` and returns a DataFrame. Jobs write their output to a new
scratch directory. Each `x_sql` module expresses the results of module `x` in DuckDB SQL, as an
independent check.
"""
