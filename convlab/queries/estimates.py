"""Low-cost approximations of reports that need a sort or a large shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.operators import sketches
from convlab.queries.inputs import read_clicks, read_valid_scores
from convlab.schema import CLICK_FIELDS

_GROUP_COLUMNS = ["model", "split"]


def approx_vocab_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cumulative cardinality by day, to show when to switch from one-hot encoding to hashing."""
    clicks = read_clicks(spark, data_dir).withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    return sketches.estimate_vocabulary_growth(clicks, CLICK_FIELDS, "received_date")


def approx_frequent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's frequent values. The threshold is just under 1%, so no value that reaches 1% is missed."""
    return sketches.find_frequent_features(
        read_clicks(spark, data_dir), CLICK_FIELDS, min_share=0.009
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model and split in a single pass over the score log."""
    return sketches.approximate_auc(read_valid_scores(spark, data_dir), _GROUP_COLUMNS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 101 points for plotting."""
    return sketches.approximate_roc_curve(
        read_valid_scores(spark, data_dir), _GROUP_COLUMNS
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score percentiles for installs and non-installs, to assess class separation."""
    percentiles = [1, 10, 25, 50, 75, 90, 99]
    return sketches.approximate_score_quantiles(
        read_valid_scores(spark, data_dir), [*_GROUP_COLUMNS, "label"], percentiles
    )
