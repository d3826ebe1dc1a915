"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write results take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that use a model take `model_dir`, which defaults to the data
directory. Each `*_sql` module holds DuckDB reference queries for the matching job module;
the tests compare job output against them.
"""
