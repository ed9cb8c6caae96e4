"""Readers for input tables, each stored as a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from convlab import files
from convlab.schema import TABLE_SCHEMAS

_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that limits files per micro-batch and accepts new files regardless of their timestamp."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 5_000
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    # The file source treats a literal path as a directory; a glob can also match a single file.
    return reader.parquet(files.to_glob_pattern(spark, f"{data_dir}/{name}.parquet"))


def ensure_min_partitions(df: DataFrame, *unique_key: str) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row processing.

    Inputs that already have enough partitions are returned unchanged. Passing a key avoids the sort that
    Spark performs before round-robin repartitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
