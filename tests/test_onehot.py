import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from convlab.operators import onehot
from convlab.operators.joins import BROADCAST_LIMIT_SETTING
from convlab.operators.scoring import score_onehot
from convlab.plans.vocabulary import append_to_vocabulary
from convlab.queries.onehot import (
    onehot_encode,
    onehot_vocabulary,
    vocabulary_daily_append,
)
from convlab.workspace import materialize, store, store
from tests import brute_force
from tests.builders import NOON, click, read_rows, table, collect_sorted_tuples
from tests.query_plans import physical_plan


@pytest.mark.parametrize(
    ("tables", "limit"), [("awkward_dir", 10**9), ("medium_dir", 10_000)]
)
def test_encodes_clicks_with_training_vocabulary(
    spark, request, configure, tables, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    data_dir = request.getfixturevalue(tables)
    clicks_by_id = {
        row["click_id"]: row
        for row in brute_force.labelled(read_rows(data_dir, "ad_clicks"))
    }
    train_rows = [
        row
        for click_id, row in clicks_by_id.items()
        if brute_force.half(click_id) == "train"
    ]

    entries = onehot_vocabulary(spark, data_dir).collect()
    feature_index = {(field_no, value): idx for field_no, value, idx in entries}
    assert feature_index.keys() == set().union(*map(brute_force.pairs, train_rows))
    assert sorted(row.idx for row in entries) == list(range(len(feature_index)))

    expected = []
    for click_id, row in sorted(clicks_by_id.items()):
        indices = sorted(
            feature_index[pair]
            for pair in brute_force.pairs(row) & feature_index.keys()
        )
        expected.append(
            (
                click_id,
                brute_force.half(click_id),
                row["label"],
                len(feature_index),
                len(indices),
                indices,
            )
        )
    assert collect_sorted_tuples(onehot_encode(spark, data_dir)) == expected


def test_click_with_only_unseen_values_is_retained_and_scored_as_intercept(spark):
    fields = ["f02", "f03"]
    vocabulary_df = onehot.build_vocabulary(
        table(spark, "ad_clicks", [click(1, f02="x", f03="x")]), fields
    )
    assert collect_sorted_tuples(vocabulary_df, *onehot.FEATURE) == [(0, "x"), (1, "x")]

    unseen_df = table(spark, "ad_clicks", [click(2, f02="z", f03="X")] * 3)
    assert collect_sorted_tuples(
        onehot.encode(unseen_df, fields, vocabulary_df, ["click_id"])
    ) == [(2, 3, [])]
    weights_df = spark.createDataFrame(
        [(-1, "", 0.75), (0, "x", 9.0)], [*onehot.FEATURE, "weight"]
    )
    assert collect_sorted_tuples(
        score_onehot(unseen_df, fields, weights_df, ["click_id"]), "margin"
    ) == [(0.75,)]


def test_large_lookup_scans_once_and_shuffles_only_high_cardinality_fields(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 2_000)
    fields = ["country", "device"]
    clicks_df = store(
        spark.range(3_000).selectExpr(
            "id",
            "string(id % 4) AS country",
            "string(if(id % 3 = 0, -1, id)) AS device",
        )
    )
    lookup_df = (
        onehot.explode_features(clicks_df, fields)
        .distinct()
        .withColumn("number", F.col("field_value").cast("int"))
    )
    result_df = onehot.look_up(
        clicks_df, fields, materialize(lookup_df.filter("number > 1")), "number", ["id"]
    )

    plan = physical_plan(result_df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert set(re.findall(r"field_no, (\d+), field_value", plan)) == {"1"}
    values = [
        (i, field_no, value)
        for i in range(3_000)
        for field_no, value in enumerate([i % 4, i if i % 3 else -1])
    ]
    assert collect_sorted_tuples(result_df) == [
        (i, field_no, value if value > 1 else None) for i, field_no, value in values
    ]


def test_daily_vocabulary_is_indexed_by_first_received_date(spark, awkward_dir):
    first_seen = {}
    for row in sorted(
        read_rows(awkward_dir, "ad_clicks"),
        key=lambda row: row["received_at"],
        reverse=True,
    ):
        first_seen |= dict.fromkeys(brute_force.pairs(row), row["received_at"].date())
    entries = vocabulary_daily_append(spark, awkward_dir).orderBy("idx").collect()
    assert {
        (row.field_no, row.field_value): row.first_date for row in entries
    } == first_seen
    assert [row.idx for row in entries] == list(range(len(first_seen)))
    assert [row.first_date for row in entries] == sorted(first_seen.values())


def test_vocabulary_append_preserves_indices_and_is_idempotent(spark, output):
    day1_df = table(spark, "ad_clicks", [click(1, f02="z"), click(2, f02="m")])
    day2_df = table(
        spark,
        "ad_clicks",
        [click(i, 0, NOON + timedelta(1), f02=value) for i, value in enumerate("za")],
    )
    initial_entries = collect_sorted_tuples(
        append_to_vocabulary(day1_df, output, ["f02"]), "idx", "field_value"
    )
    for batch_df in (day2_df, day2_df, day1_df):
        assert collect_sorted_tuples(
            append_to_vocabulary(batch_df, output, ["f02"]), "idx", "field_value"
        ) == [*initial_entries, (2, "a")]


def test_large_lookup_uses_single_broadcast_join_for_low_cardinality_fields(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 4_000)
    fields = [*(f"flag{i}" for i in range(10)), "device"]
    clicks_df = spark.range(500).selectExpr(
        "id",
        *(f"string(id % 2) AS {name}" for name in fields[:-1]),
        "string(id) AS device",
    )
    weights_df = materialize(
        onehot.explode_features(clicks_df, fields)
        .distinct()
        .withColumn("weight", F.expr("double(field_value)"))
    )
    scores_df = score_onehot(clicks_df, fields, weights_df, ["id"])
    assert (
        len(
            re.findall(
                r"^\(\d+\) BroadcastHashJoin", physical_plan(scores_df), re.MULTILINE
            )
        )
        == 1
    )
    assert collect_sorted_tuples(scores_df, "id", "margin") == [
        (i, i + 10 * (i % 2)) for i in range(500)
    ]


def test_large_lookup_does_not_shuffle_joined_values_with_clicks(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 2_000)
    fields = ["country", "device", "page"]
    clicks_df = spark.range(600).selectExpr(
        "id",
        "string(id % 4) AS country",
        "string(id) AS device",
        "string(id DIV 2) AS page",
    )
    features_df = (
        onehot.explode_features(clicks_df, fields)
        .distinct()
        .filter("field_value <> '3'")
    )
    lookup_df = materialize(
        features_df.withColumn(
            "lifts", F.expr("array(double(field_no), double(field_value))")
        )
    )
    result_df = onehot.look_up(clicks_df, fields, lookup_df, "lifts", ["id"])

    plan_tree = physical_plan(result_df).split("\n\n")[0]
    assert plan_tree.index("BroadcastHashJoin") < plan_tree.index("Exchange")
    values = [
        (i, field_no, value)
        for i in range(600)
        for field_no, value in enumerate([i % 4, i, i // 2])
    ]
    assert collect_sorted_tuples(result_df) == [
        (i, field_no, None if value == 3 else [field_no, value])
        for i, field_no, value in values
    ]


def test_lookup_by_size_does_not_shuffle_low_cardinality_fields(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 2_000)
    fields = ["device", "country", "page"]
    clicks_df = store(
        spark.range(600).selectExpr(
            "id", "string(id) device", "string(id % 4) country", "string(id DIV 2) page"
        )
    )
    features_df = (
        onehot.explode_features(clicks_df, fields)
        .distinct()
        .filter("field_value <> '3'")
    )
    lookup_df = materialize(
        features_df.withColumn(
            "lifts", F.expr("array(double(field_no), double(field_value))")
        )
    )
    result_df = onehot.look_up_by_size(clicks_df, fields, lookup_df, "lifts", ["id"])

    read_schemas = sorted(
        re.findall(r"ReadSchema: struct<(.*)>", physical_plan(result_df))
    )
    assert read_schemas == [
        "id:bigint,country:string",
        "id:bigint,device:string,page:string",
    ]
    values = [
        (i, field_no, value)
        for i in range(600)
        for field_no, value in enumerate([i, i % 4, i // 2])
    ]
    assert collect_sorted_tuples(result_df) == [
        (i, field_no, None if value == 3 else [field_no, value])
        for i, field_no, value in values
    ]
