"""Running totals, ranks and dense indices over groups of any size.

A plain window sorts a whole group in one task. Here, rows are range-partitioned into ranges of roughly equal
size; each range is summed independently and offset by the total of the preceding ranges. Range boundaries are
literals in the query plan, so a retried task assigns every row to the same range.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal

Aggregate = Callable[[str], Column]

_TARGET_ROWS_PER_RANGE = 4_000_000
_RANGES_PER_CORE = 4
_MAX_RANGES = 2**15
_SAMPLES_PER_RANGE = 20


def with_range_id(df: DataFrame, order_cols: Sequence[Column]) -> DataFrame:
    """Add a `_range` ID that is non-decreasing in `order_cols` order.

    The sort keys must be numbers or strings, and never null or NaN.
    """
    keyed_df = df.withColumn(
        "_key",
        F.struct(*(column.alias(f"k{i}") for i, column in enumerate(order_cols))),
    )
    keys_df = keyed_df.select("_key.*")
    num_rows = keys_df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        _MAX_RANGES,
        max(_RANGES_PER_CORE * num_cores, num_rows / _TARGET_ROWS_PER_RANGE),
    )
    depth = math.ceil(math.log2(num_ranges))
    sample = sorted(
        keys_df.sample(
            min(1.0, _SAMPLES_PER_RANGE * 2**depth / max(num_rows, 1)), seed=0
        ).collect()
    )

    # Binary search, unrolled for Spark codegen: each level splits every range at its sample median.
    ranged_df = keyed_df.withColumn("_range", F.lit(0))
    for level in range(depth if sample else 0):
        medians = [
            sample[len(sample) * (2 * i + 1) // 2 ** (level + 1)].asDict()
            for i in range(2**level)
        ]
        in_upper_half = array_literal(medians, keys_df.schema.simpleString())[
            F.col("_range")
        ] <= F.col("_key")
        ranged_df = ranged_df.withColumn(
            "_range", 2 * F.col("_range") + in_upper_half.cast("int")
        )
    return ranged_df.drop("_key")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    measures: Mapping[str, Column],
    agg_func: Aggregate = F.sum,
) -> DataFrame:
    """Add an inclusive running sum (`<name>`) and a group total (`<name>_total`) for each name in `measures`.

    `order_cols` sort ascending and together should be unique within a group. `agg_func` defaults to sum, but
    may be any aggregate that can be reapplied to its own partial results, such as `max`.
    """
    sort_keys = {
        f"_sort{position}": column for position, column in enumerate(order_cols)
    }
    ranged_df = with_range_id(df, order_cols).withColumns({**sort_keys, **measures})
    total_cols = [f"{name}_total" for name in measures]

    # These two windows process only one row per range.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_rows = (
        ranged_df.groupBy(*group_cols, "_range")
        .agg(*(agg_func(name).alias(name) for name in measures))
        .select(
            *group_cols,
            "_range",
            *(agg_func(name).over(preceding_window).alias(name) for name in measures),
            *(
                agg_func(name).over(group_window).alias(total_col)
                for name, total_col in zip(measures, total_cols)
            ),
            F.lit(True).alias("_opener"),
        )
    )

    # An offset row has null sort keys, so it sorts first in its range and seeds it with the preceding ranges' total.
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged_df.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name in [*measures, *total_cols]
            }
        )
        .filter(F.col("_opener").isNull())
        .select(*df.columns, *measures, *total_cols)
    )


def with_running_count(
    df: DataFrame, order_cols: Sequence[Column], output_col: str, measure: Column
) -> DataFrame:
    """Like `with_running_totals`, but for a single ungrouped integer `measure`, so each range has only one total."""
    ranged_df = with_range_id(df, order_cols)
    range_totals = dict(ranged_df.groupBy("_range").agg(F.sum(measure)).collect())
    offsets = list(
        accumulate(
            (range_totals.get(i, 0) for i in range(max(range_totals, default=0) + 1)),
            initial=0,
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols, *df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = array_literal(offsets, "bigint")[F.col("_range")] + F.sum(
        measure
    ).over(running_window)
    return ranged_df.withColumns(
        {
            output_col: running_total,
            f"{output_col}_total": F.lit(offsets[-1]).cast("bigint"),
        }
    ).drop("_range")


def with_dense_index(
    df: DataFrame, order_cols: Sequence[Column], start: int = 0
) -> DataFrame:
    """Add `idx`, a consecutive row index beginning at `start` and ordered by `order_cols`."""
    numbered_df = with_running_count(df, order_cols, "_place", F.lit(1))
    return numbered_df.select(*df.columns, (F.col("_place") + (start - 1)).alias("idx"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group with their rank (`place`). Spark pushes the group limit down to each task."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
