from datetime import timedelta

from pyspark.sql import functions as F

from convlab.operators.as_of import as_of, enrich_as_of, compute_history_counts
from tests.builders import (
    NOON,
    body,
    click,
    response,
    lookup_result,
    table,
    collect_sorted_tuples,
)


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def test_enrichment_uses_latest_complete_response_as_of_click_time(spark):
    lookups = [
        (1, body(lookup_result()), 1),
        (3, body(lookup_result()), 2),
        (2, body(lookup_result()), 2),
        (4, body(), 3),
        (0, body(lookup_result()), 5),
    ]
    responses = table(
        spark,
        "app_lookups",
        [
            response(fetch_id, "a", text, hours_after_noon(hour))
            for fetch_id, text, hour in lookups
        ],
    )
    clicks = [
        click(hour, app_id="a", click_time=str(hours_after_noon(hour)))
        for hour in (0, 1, 2, 4, 4, 5)
    ]
    clicks += [
        click(6, app_id="a", click_time="soon"),
        click(7, app_id=None, click_time=str(hours_after_noon(9))),
    ]
    enriched = enrich_as_of(
        table(spark, "ad_clicks", clicks).select("click_id", "app_id", "click_time"),
        responses,
    )
    assert collect_sorted_tuples(enriched, "click_id", "status", "fetch_id") == [
        (0, "unknown", None),
        (1, "ok", 1),
        (2, "ok", 3),
        (4, "ok", 3),
        (4, "ok", 3),
        (5, "ok", 0),
        (6, "no_time", None),
        (7, "unknown", None),
    ]


def test_history_counts_exclude_current_click_duplicates_and_later_arrivals(spark):
    rows = [(1, 1, 0, 3), (1, 1, 0, 3), (2, 0, 1, 0), (3, None, 1, 2), (4, 1, 3, 1)]
    clicks = [
        click(
            click_id,
            label,
            hours_after_noon(received_hour),
            app_id="a",
            click_time=str(hours_after_noon(click_hour)),
        )
        for click_id, label, received_hour, click_hour in rows
    ]
    history_counts = compute_history_counts(table(spark, "ad_clicks", clicks))
    assert collect_sorted_tuples(
        history_counts, "click_id", "app_clicks", "app_installs", "device_clicks"
    ) == [
        (1, 1, 0, None),
        (2, 0, 0, None),
        (3, 2, 1, None),
        (4, 1, 1, None),
    ]


def test_probe_rows_with_same_key_and_timestamp_are_spread_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(6_000).selectExpr(
        "'hot' AS key", "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS at"
    )
    result = as_of(
        skewed_df, skewed_df.limit(5), ["key"], {"n": F.lit(1)}, F.sum, inclusive=True
    )
    partition_counts = result.groupBy(F.spark_partition_id(), "n").count().collect()
    assert {row.n for row in partition_counts} == {5}
    assert max(row["count"] for row in partition_counts) < 6_000 / 2
