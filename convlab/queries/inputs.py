"""Shared helpers for reading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession

from convlab.operators import hashed
from convlab.operators.metrics import is_valid_score
from convlab.operators.sampling import TRAIN_VALIDATION_SPLIT, filter_labelled
from convlab.sources.tables import read_table, ensure_min_partitions


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `ad_clicks` table."""
    return read_table(spark, data_dir, "ad_clicks")


def read_repartitioned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `ad_clicks`, repartitioned across cores for queries that hash or encode every field."""
    return ensure_min_partitions(read_clicks(spark, data_dir), "_metadata.row_index")


def with_train_validation_split(clicks: DataFrame) -> DataFrame:
    """Filter to labelled clicks and add a train/validation `split` column."""
    return TRAIN_VALIDATION_SPLIT.assign(filter_labelled(clicks), "click_id")


def read_hashed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `label` and hashed `features` of each labelled click."""
    return hashed.encode(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)), ["label"]
    )


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `score_log` that have a valid label and probability."""
    return read_table(spark, data_dir, "score_log").filter(is_valid_score())
