"""Label queries: dataset splits, class balance and corrections from late-arriving installs."""

from pyspark.sql import DataFrame, SparkSession

from convlab.operators import sampling
from convlab.operators.installs import install_delay_histogram
from convlab.operators.metrics import with_baseline
from convlab.operators.sampling import (
    EXPERIMENT_SPLITS,
    TRAIN_VALIDATION_SPLIT,
    compute_install_rates,
    filter_labelled,
)
from convlab.plans.ingest import merge_late_installs
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_clicks
from convlab.sources.outputs import fresh_output
from convlab.sources.tables import read_table


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every click to a split for each of the three standard experiments."""
    split_columns = (
        split.part("click_id").alias(f"split_{split.seed}")
        for split in EXPERIMENT_SPLITS
    )
    return read_clicks(spark, data_dir).select("click_id", *split_columns)


RANDOM_SPLIT_SQL = f"""
SELECT click_id, {sql.three_way_split("click_id", 68)} AS split_68, {sql.three_way_split("click_id", 32)} AS split_32,
    {sql.three_way_split("click_id", 25)} AS split_25
FROM ad_clicks
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install rate per split of each standard experiment to check that the splits are comparable."""
    clicks = filter_labelled(read_clicks(spark, data_dir))
    return sampling.compute_class_balance(clicks, "click_id", EXPERIMENT_SPLITS)


CLASS_BALANCE_SQL = " UNION ALL ".join(
    f"""SELECT {seed} AS seed, {sql.three_way_split("click_id", seed)} AS split, {sql.INSTALL_RATE_AGGREGATES}
    FROM ad_clicks WHERE label IN (0, 1) GROUP BY split"""
    for seed in (68, 32, 25)
)


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of a baseline that always predicts the training install rate."""
    clicks = TRAIN_VALIDATION_SPLIT.assign(
        filter_labelled(read_clicks(spark, data_dir)), "click_id"
    )
    return with_baseline(compute_install_rates(clicks, ["split"])).select(
        "split", "n", "train_rate", "baseline_log_loss"
    )


BASELINE_LOG_LOSS_SQL = f"""
SELECT split, count(*) AS n, train_rate, avg({sql.loss("train_rate")}) AS baseline_log_loss
FROM (SELECT *, avg(label) FILTER (split = 'train') OVER () AS train_rate FROM {sql.SPLIT_CLICKS})
GROUP BY split, train_rate
"""


def late_install_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late installs into the clicks, write the result and return each label with a `changed` flag."""
    clicks = read_clicks(spark, data_dir)
    late_installs = read_table(spark, data_dir, "late_installs")
    merged = merge_late_installs(
        clicks, late_installs, fresh_output(spark, "merged-clicks")
    )
    return merged.select("click_id", "label", "install_time", "changed")


LATE_INSTALL_MERGE_SQL = f"""
SELECT click_id, if(changed, 1, label) AS label,
    if(changed, strftime(installed_at, '%Y-%m-%d %H:%M:%S'), install_time) AS install_time, changed
FROM (
    SELECT *, installed_at IS NOT NULL AND label IS DISTINCT FROM 1 AS changed
    FROM {sql.DISTINCT_CLICKS}
    LEFT JOIN (SELECT click_id, min(installed_at) AS installed_at FROM late_installs GROUP BY 1) USING (click_id))
"""


def install_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly histogram of click-to-install delays to help choose an attribution window."""
    return install_delay_histogram(
        read_clicks(spark, data_dir), read_table(spark, data_dir, "late_installs")
    )


INSTALL_DELAY_PROFILE_SQL = f"""
WITH moments AS (
    SELECT click_id, installed_at FROM late_installs
    UNION SELECT click_id, {sql.parse_log_time("install_time")} FROM ad_clicks),
delays AS (
    SELECT min(date_diff('microsecond', clicked_at, installed_at)) // 3600000000 AS delay_hours
    FROM (SELECT click_id, {sql.parse_log_time("click_time")} AS clicked_at FROM ad_clicks)
    JOIN moments USING (click_id) WHERE installed_at >= clicked_at GROUP BY click_id)
SELECT delay_hours, count(*) AS installs,
    sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS cumulative_share
FROM delays GROUP BY delay_hours
"""
