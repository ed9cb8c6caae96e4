"""Point-in-time features, computed as of click time so that future data cannot leak into training."""

from pyspark.sql import DataFrame, SparkSession

from convlab.operators import as_of
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_clicks
from convlab.sources.tables import read_table


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each click with app attributes from the latest complete lookup response as of click time."""
    clicks = read_clicks(spark, data_dir).select("click_id", "app_id", "click_time")
    return as_of.enrich_as_of(clicks, read_table(spark, data_dir, "app_lookups"))


POINT_IN_TIME_ENRICHMENT_SQL = f"""
SELECT click_id, c.app_id,
    CASE WHEN clicked_at IS NULL THEN 'no_time' WHEN fetch_id IS NULL THEN 'unknown' ELSE 'ok' END AS status,
    fetch_id, fetched_at, {sql.ATTRIBUTES}
FROM (SELECT *, row_number() OVER () AS row_no, {sql.parse_log_time("click_time")} AS clicked_at FROM ad_clicks) c
LEFT JOIN (SELECT * EXCLUDE (status) FROM {sql.RESPONSES} WHERE status = 'ok') r
    ON r.app_id = c.app_id AND fetched_at <= clicked_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def click_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct click, count previously received clicks and installs for its app, publisher and device."""
    return as_of.compute_history_counts(read_clicks(spark, data_dir))


_HISTORY_FEATURE_COLUMNS = ", ".join(
    f"""if(c.{field} <> '' AND c.clicked_at IS NOT NULL, (
        SELECT count(*) FROM clicks h
        WHERE h.{field} = c.{field} AND h.received_at < c.clicked_at AND h.click_id <> c.click_id
            AND h.label IN ({labels})), NULL) AS {name}_{measure}"""
    for name, field in as_of.HISTORY_FIELDS.items()
    for measure, labels in (("clicks", "0, 1"), ("installs", "1"))
)
CLICK_HISTORY_FEATURES_SQL = f"""
WITH clicks AS MATERIALIZED (SELECT *, {sql.parse_log_time("click_time")} AS clicked_at FROM {sql.DISTINCT_CLICKS})
SELECT click_id, {_HISTORY_FEATURE_COLUMNS} FROM clicks c
"""
