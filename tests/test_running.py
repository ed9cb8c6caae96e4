import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from convlab.operators.running import (
    with_running_count,
    with_running_totals,
    with_dense_index,
    with_range_id,
)
from tests.builders import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows share one `x` value and one group key is null."""
    return spark.range(20_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0.5D, sin(id)) AS x",
        "nullif(if(id % 5 < 3, 0, id % 5), 4) AS group",
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_window_aggregation(rows, by):
    window = Window.partitionBy(*by)
    amount = F.col("id") % 7
    expected_df = rows.select(
        "id", F.sum(amount).over(window.orderBy("x", "id")), F.sum(amount).over(window)
    )
    actual_df = with_running_totals(
        rows, by, [F.col("x"), F.col("id")], {"sum": amount}
    )
    assert collect_sorted_tuples(
        actual_df, "id", "sum", "sum_total"
    ) == collect_sorted_tuples(expected_df)


def test_running_count_follows_unicode_code_point_order(spark):
    texts = sorted(
        f"{prefix}{i}"
        for prefix in ["", "Z", "a", "é", "\uffee", "😀"]
        for i in range(40)
    )
    df = spark.createDataFrame([(text,) for text in reversed(texts)], "text string")
    result_df = with_running_count(df, [F.col("text")], "n", F.lit(2))
    assert collect_sorted_tuples(result_df) == [
        (text, 2 * rank, 2 * len(texts)) for rank, text in enumerate(texts, 1)
    ]


def test_range_partitioning_splits_skewed_key(rows):
    range_sizes = (
        with_range_id(rows, [F.col("x"), F.col("id")])
        .groupBy("_range")
        .count()
        .collect()
    )
    assert max(row["count"] for row in range_sizes) < 20_000 / 7


@pytest.mark.parametrize("count", [0, 1, 5_000])
def test_dense_index_is_contiguous_and_follows_sort_order(spark, count):
    indexed_df = with_dense_index(spark.range(count), [-F.col("id")], start=2**40)
    assert collect_sorted_tuples(indexed_df) == [
        (i, 2**40 + count - 1 - i) for i in range(count)
    ]


def test_dense_index_is_unique_with_duplicate_sort_keys(spark):
    assert collect_sorted_tuples(
        with_dense_index(spark.range(500), [F.col("id") % 3]), "idx"
    ) == [(i,) for i in range(500)]
