"""Streaming jobs that process all available input, then return the output they wrote."""

from pyspark.sql import DataFrame, SparkSession

from convlab.queries import sql_parts as sql
from convlab.schema import ATTRIBUTE_COLUMNS, CLICK_FIELDS
from convlab.sources.models import WEIGHTS
from convlab.sources.outputs import fresh_output
from convlab.sources.tables import read_table, stream_table
from convlab.streaming.clicks import (
    start_enrichment,
    start_ingest,
    start_label_corrections,
    start_lookup_queue,
)
from convlab.streaming.models import start_online_training, start_scoring
from convlab.streaming.monitors import start_hourly_rates, start_loss_monitor


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming raw lines into clicks with named columns and quarantine invalid lines."""
    output = fresh_output(spark, "click-stream")
    start_ingest(
        stream_table(spark, data_dir, "click_lines"), output
    ).awaitTermination()
    return output.read_all("clicks").drop("log_file")


STREAM_CLICK_INGEST_SQL = f"SELECT line_id, arrived_at, {', '.join(CLICK_FIELDS)}, label FROM {sql.VALID_LINES}"


def stream_click_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming clicks and score them with every saved model."""
    clicks = stream_table(spark, data_dir, "ad_clicks")
    weights = read_table(spark, data_dir, "model_weights")
    output = fresh_output(spark, "score-stream")
    start_scoring(clicks, weights, output).awaitTermination()
    return output.read_all("scores")


STREAM_CLICK_SCORING_SQL = f"SELECT click_id, model, p FROM {sql.model_scores(sql.DISTINCT_CLICKS, 'click_id')}"


def stream_enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming clicks with app attributes, keeping only those whose app has a complete catalog entry."""
    clicks = stream_table(spark, data_dir, "ad_clicks")
    catalog = read_table(spark, data_dir, "app_catalog")
    output = fresh_output(spark, "enriched-stream")
    start_enrichment(clicks, catalog, output).awaitTermination()
    return output.read_all("enriched").select(
        "click_id", "app_id", "label", *ATTRIBUTE_COLUMNS
    )


STREAM_ENRICH_CLICKS_SQL = f"""
SELECT click_id, app_id, label, {sql.ATTRIBUTES}
FROM ad_clicks JOIN app_catalog USING (app_id) WHERE {sql.IS_COMPLETE}
"""


def stream_new_app_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each app that needs a store lookup, once, when its first click arrives."""
    clicks = stream_table(spark, data_dir, "ad_clicks")
    catalog = read_table(spark, data_dir, "app_catalog")
    output = fresh_output(spark, "lookup-queue")
    start_lookup_queue(clicks, catalog, output).awaitTermination()
    return output.read_all("queue")


STREAM_NEW_APP_KEYS_SQL = f"""
SELECT DISTINCT app_id, if(updated_at IS NULL, 'unknown', 'incomplete') AS reason
FROM ad_clicks LEFT JOIN app_catalog USING (app_id) WHERE app_id <> '' AND NOT {sql.IS_COMPLETE}
"""


def stream_hourly_install_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly install rate by click time, including late-arriving lines."""
    output = fresh_output(spark, "hourly-rates")
    start_hourly_rates(
        stream_table(spark, data_dir, "click_lines"), output
    ).awaitTermination()
    return output.read_latest("hourly_rates")


STREAM_HOURLY_INSTALL_RATE_SQL = f"""
SELECT date_trunc('hour', {sql.parse_log_time("click_time")}) AS hour_start, {sql.INSTALL_RATE_AGGREGATES}
FROM {sql.VALID_LINES} WHERE hour_start IS NOT NULL GROUP BY hour_start
"""


def stream_loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily log loss and mean prediction as labelled scores arrive."""
    output = fresh_output(spark, "loss-monitor")
    start_loss_monitor(
        stream_table(spark, data_dir, "score_log"), output
    ).awaitTermination()
    return output.read_latest("daily_losses")


STREAM_LOSS_MONITOR_SQL = f"""
SELECT model, split, scored_at::DATE AS score_date, count(*) AS n, sum(label)::BIGINT AS installs,
    avg(p) AS mean_p, avg({sql.loss()}) AS log_loss
FROM {sql.VALID_SCORES} GROUP BY 1, 2, 3
"""


def stream_late_install_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join late installs to their clicks, regardless of arrival order, and emit label corrections."""
    clicks = stream_table(spark, data_dir, "ad_clicks")
    late_installs = stream_table(spark, data_dir, "late_installs")
    output = fresh_output(spark, "label-corrections")
    start_label_corrections(clicks, late_installs, output).awaitTermination()
    return output.read_all("corrections")


STREAM_LATE_INSTALL_MATCH_SQL = """
SELECT DISTINCT click_id, installed_at, app_id, label AS old_label
FROM late_installs JOIN ad_clicks USING (click_id) WHERE installed_at IS NOT NULL AND label IS DISTINCT FROM 1
"""


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hashed model incrementally on incoming labelled clicks and return the final weights."""
    output = fresh_output(spark, "online-model")
    start_online_training(
        stream_table(spark, data_dir, "ad_clicks"), output
    ).awaitTermination()
    return output.read_latest(WEIGHTS).select("idx", "weight")
