"""Readers for the tables in a corpus directory, each stored as a Parquet file or dataset named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators.skew import repartition_small_input


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_input(read_table(spark, corpus_dir, "documents"), "doc_id")
