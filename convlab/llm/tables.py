"""Readers for the corpus tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from convlab.sources.tables import ensure_min_partitions


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents (`doc_id`, `text`, `lang`, `source`, `n_chars`) with enough partitions to use every core."""
    return ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must not appear in the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and the 0/1 `quality` and `toxic` labels, available for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")
