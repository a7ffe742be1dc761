"""Named queries over a data directory. Each takes ``(spark, data_dir)``, writes no output and returns a DataFrame.

Queries that can be expressed in plain SQL have a reference implementation in an adjacent ``*_SQL`` constant.
That SQL uses the DuckDB dialect and is not optimised for scale; the tests compare each query's result against it.
"""
