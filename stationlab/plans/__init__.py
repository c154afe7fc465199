"""Predefined jobs. Each takes a SparkSession and the input location, and returns a DataFrame.

Jobs that write data also accept an output path, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a companion ``*_sql`` module of DuckDB reference
queries, which the tests use to validate the jobs' results.
"""
