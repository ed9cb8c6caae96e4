import pytest
from pyspark.sql import functions as F

from convlab.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from tests.builders import collect_sorted_tuples
from tests.query_plans import physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have join key 7, and a tenth of the rest have a null key."""
    return spark.range(20_000).withColumn(
        "key",
        F.expr(
            "CAST(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 <> 1 THEN id % 5000 END AS INT)"
        ),
    )


@pytest.fixture
def lookup(spark):
    return spark.range(4_000).selectExpr("id AS key", "concat('value ', id) AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1_000, 10**9])
def test_all_join_strategies_match_plain_join(facts, lookup, configure, how, limit):
    configure(BROADCAST_LIMIT_SETTING, limit)
    assert collect_sorted_tuples(
        lookup_join(facts, lookup, ["key"], how)
    ) == collect_sorted_tuples(facts.join(lookup, "key", how))


def test_small_lookup_join_avoids_shuffling_facts(facts, lookup):
    assert "hashpartitioning" not in physical_plan(lookup_join(facts, lookup, ["key"]))


def test_hot_keys_bypass_shuffle_in_large_lookup_join(facts, lookup, configure):
    configure(BROADCAST_LIMIT_SETTING, 1_000)
    configure("spark.sql.adaptive.enabled", "false")
    joined = lookup_join(facts, lookup, ["key"])
    assert "SortMergeJoin" in physical_plan(joined)
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 20_000 / 5
    )


def test_hot_key_is_salted_when_no_lookup_row_fits_broadcast_limit(
    facts, lookup, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    joined = lookup_join(facts, lookup, ["key"])
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 20_000 / 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_supports_many_to_many(facts, lookup, how):
    duplicate_key_lookup = lookup.union(lookup.withColumn("value", F.upper("value")))
    assert collect_sorted_tuples(
        salted_join(facts, duplicate_key_lookup, ["key"], how)
    ) == collect_sorted_tuples(facts.join(duplicate_key_lookup, "key", how))


def test_fits_broadcast_measures_bytes_not_rows(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 1_000)
    assert fits_broadcast(spark.range(10))
    assert fits_broadcast(spark.range(0))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 2000) AS text"))
    assert not fits_broadcast(spark.range(1).selectExpr("sequence(1, 2000) AS numbers"))
