"""Late-arriving install notices for clicks originally logged without an install."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.text import format_log_time, parse_log_time
from convlab.operators.joins import lookup_join, salted_join
from convlab.operators.running import with_running_count
from convlab.workspace import materialize


def is_unconverted() -> Column:
    """Return whether a notice would update the click, i.e. its label is null or anything other than 1."""
    return ~F.col("label").eqNullSafe(1)


def merge_notices(clicks: DataFrame, notices: DataFrame) -> DataFrame:
    """Deduplicate clicks and apply the earliest notice to each unconverted one; `changed` flags updated rows."""
    earliest_notices = notices.groupBy("click_id").agg(
        F.min("installed_at").alias("_installed_at")
    )
    needs_update = F.col("_installed_at").isNotNull() & is_unconverted()
    install_time = F.when(
        needs_update, format_log_time(F.col("_installed_at"))
    ).otherwise(F.col("install_time"))
    label = F.when(needs_update, 1).otherwise(F.col("label"))
    return (
        clicks.dropDuplicates(["click_id"])
        .join(earliest_notices, "click_id", "left")
        .withColumns(
            {"install_time": install_time, "label": label, "changed": needs_update}
        )
        .drop("_installed_at")
    )


def correct_labels(clicks: DataFrame, notices: DataFrame) -> DataFrame:
    """Set `label` to 1 for clicks that have a notice with an install time. Duplicate clicks are preserved."""
    converted_ids = notices.dropna(subset=["click_id", "installed_at"]).select(
        "click_id", F.lit(1).alias("_noticed")
    )
    flagged_clicks = lookup_join(
        clicks, materialize(converted_ids.distinct()), ["click_id"]
    )
    return flagged_clicks.withColumn("label", F.coalesce("_noticed", "label")).drop(
        "_noticed"
    )


def find_unusable_notices(clicks: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the notices that `merge_notices` cannot apply, each with a `reason`."""
    notice_click_ids = notices.select("click_id").distinct()
    unmatched_ids = notice_click_ids.join(
        clicks.select("click_id").distinct(), "click_id", "left_anti"
    )
    flagged_notices = lookup_join(
        notices,
        materialize(unmatched_ids.withColumn("_unmatched", F.lit(True))),
        ["click_id"],
    )
    reason = (
        F.when(F.col("click_id").isNull(), "no_click_id")
        .when(F.col("installed_at").isNull(), "no_install_time")
        .when(F.col("_unmatched"), "unknown_click")
    )
    return flagged_notices.select(*notices.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def install_delay_histogram(clicks: DataFrame, notices: DataFrame) -> DataFrame:
    """Count clicks by whole hours to their first install, using both logged install times and notices."""
    event_times = clicks.select(
        "click_id",
        parse_log_time(F.col("click_time")).alias("clicked_at"),
        parse_log_time(F.col("install_time")).alias("installed_at"),
    )
    click_times = event_times.drop("installed_at").dropDuplicates(["click_id"])
    notice_times = salted_join(
        notices.select("click_id", "installed_at"), click_times, ["click_id"]
    )
    delays = (
        event_times.unionByName(notice_times)
        .filter(F.col("installed_at") >= F.col("clicked_at"))
        .groupBy("click_id")
        .agg(
            F.expr("min(installed_at - clicked_at) DIV INTERVAL 1 HOUR").alias(
                "delay_hours"
            )
        )
    )
    histogram = materialize(
        delays.groupBy("delay_hours").agg(F.count("*").alias("installs"))
    )
    cumulative_counts = with_running_count(
        histogram, [F.col("delay_hours")], "so_far", F.col("installs")
    )
    cumulative_share = F.col("so_far") / F.col("so_far_total")
    return cumulative_counts.select(
        "delay_hours", "installs", cumulative_share.alias("cumulative_share")
    )
