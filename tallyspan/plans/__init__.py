"""Batch jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Jobs that also write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
