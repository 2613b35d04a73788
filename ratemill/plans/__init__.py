"""Batch jobs. Each takes a SparkSession and the landing zone directory, and returns a DataFrame.

Jobs that accept an `output_dir` write tables there and return the written data. If it is omitted, they use
a new directory under `spark.checkpoint.dir`.
"""
