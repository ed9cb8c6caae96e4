"""Point-in-time (as-of) joins that prevent leakage of future data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.text import parse_log_time
from convlab.operators.onehot import FEATURE, explode_features
from convlab.operators.responses import OK, is_ok, parse_responses
from convlab.operators.running import Aggregate, with_running_totals
from convlab.schema import ATTRIBUTE_COLUMNS
from convlab.workspace import store

NO_TIME = "no_time"
UNKNOWN = "unknown"
HISTORY_FIELDS = {"app": "app_id", "publisher": "f04", "device": "f19"}

_MIN_TIME_SENTINEL = -(2**62)


def as_of(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    measures: Mapping[str, Column],
    aggregate: Aggregate,
    inclusive: bool,
) -> DataFrame:
    """For each probe row, add the `aggregate` of each measure over earlier events with the same keys, or null if none.

    Both inputs need the `join_keys` columns and a TIMESTAMP_NTZ column `at`. With `inclusive`, events at the probe's
    timestamp are included. Null keys and timestamps never match. Probes and events are unioned into one sorted
    timeline and evenly range-partitioned, which avoids a pairwise join and spreads large groups across tasks.
    """
    temp_names = {name: f"_amount{i}" for i, name in enumerate(measures)}
    valid_events = events.dropna(subset=[*join_keys, "at"]).select(
        *join_keys,
        "at",
        F.lit(True).alias("_event"),
        *(measure.alias(temp_names[name]) for name, measure in measures.items()),
    )
    timeline = probes.withColumn("_event", F.lit(False)).unionByName(
        valid_events, allowMissingColumns=True
    )
    # Materialize to keep row IDs stable across reads. They break ties, so equal rows can be split across ranges.
    timeline = store(timeline.withColumn("_row", F.monotonically_increasing_id()))
    epoch_micros = F.expr(
        "(`at` - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND"
    )
    tiebreaker = (F.col("_event") != inclusive).cast("int")
    sort_keys = [
        F.xxhash64(*join_keys),
        F.coalesce(epoch_micros, F.lit(_MIN_TIME_SENTINEL)),
        tiebreaker,
        F.col("_row"),
    ]
    totals = with_running_totals(
        timeline,
        join_keys,
        sort_keys,
        {name: F.col(column) for name, column in temp_names.items()},
        aggregate,
    )
    return totals.filter(~F.col("_event")).select(*probes.columns, *measures)


def enrich_as_of(clicks: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace `click_time` with a `status` and the app's latest complete response fetched at or before that time.

    The status is `no_time` if the timestamp is invalid and `unknown` if no such response exists. In both cases
    `fetch_id`, `fetched_at` and the attributes are null. A failed lookup does not overwrite an earlier response.
    """
    passthrough_columns = [
        column for column in clicks.columns if column != "click_time"
    ]
    probes = clicks.select(
        *passthrough_columns, parse_log_time(F.col("click_time")).alias("at")
    )
    complete_responses = (
        parse_responses(responses).filter(is_ok()).withColumn("at", F.col("fetched_at"))
    )
    measures = {"_known": F.struct("fetched_at", "fetch_id", *ATTRIBUTE_COLUMNS)}
    status = (
        F.when(F.col("at").isNull(), NO_TIME)
        .when(F.col("_known").isNull(), UNKNOWN)
        .otherwise(OK)
    )
    return as_of(
        probes, complete_responses, ["app_id"], measures, F.max, inclusive=True
    ).select(
        *passthrough_columns,
        status.alias("status"),
        *(f"_known.{name}" for name in ("fetch_id", "fetched_at", *ATTRIBUTE_COLUMNS)),
    )


def compute_history_counts(
    clicks: DataFrame, fields: Mapping[str, str] = HISTORY_FIELDS
) -> DataFrame:
    """Compute point-in-time `<name>_clicks` and `<name>_installs` for each distinct click's value of each field.

    To prevent label leakage, the counts include only other distinct labelled clicks received before this click
    occurred. Both counts are null if the field value is null or empty, or if `click_time` is invalid.
    """
    label = F.col("label")
    clicked_at = parse_log_time(F.col("click_time")).alias("at")
    distinct_clicks = store(
        clicks.select(
            "click_id", clicked_at, "received_at", "label", *fields.values()
        ).distinct()
    )
    features = explode_features(
        distinct_clicks,
        list(fields.values()),
        ["click_id", "at", "received_at", "label"],
    )
    has_value = F.col("field_value") != ""
    is_labelled = label.isin(0, 1)
    events = features.filter(has_value & is_labelled).withColumn(
        "at", F.col("received_at")
    )
    # Clock skew can put a click's timestamp after its `received_at`, which would count it in its own history.
    own_label = F.when(is_labelled & (F.col("received_at") < F.col("at")), label).alias(
        "own_label"
    )
    probes = features.select("click_id", *FEATURE, "at", own_label)
    history_counts = as_of(
        probes,
        events,
        FEATURE,
        {"clicks": F.lit(1), "installs": label},
        F.sum,
        inclusive=False,
    )

    own_counts = {
        "clicks": F.col("own_label").isNotNull().cast("int"),
        "installs": F.zeroifnull("own_label"),
    }

    def count_excluding_self(field_no: int, measure: str) -> Column:
        is_applicable = (
            (F.col("field_no") == field_no) & has_value & F.col("at").isNotNull()
        )
        return F.max(F.when(is_applicable, F.zeroifnull(measure) - own_counts[measure]))

    return history_counts.groupBy("click_id").agg(
        *(
            count_excluding_self(i, measure).alias(f"{name}_{measure}")
            for i, name in enumerate(fields)
            for measure in own_counts
        )
    )
