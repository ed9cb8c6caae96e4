"""Isotonic calibration: fit the monotonic mapping from model scores to install rates that minimizes squared error.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each score range is therefore
pooled in a separate task, and only the remaining pools are merged across ranges. Pool rates are distinct
fractions, so n rows produce at most about n^(2/3) pools, and about n^(1/3) in practice.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.operators.joins import lookup_join
from convlab.operators.running import with_range_id
from convlab.operators.sampling import is_install
from convlab.workspace import materialize

_POOLS_SCHEMA = (
    "model string, _range int, low double, high double, n bigint, installs bigint"
)
_RANGES_PER_MERGE = 256


def fit_calibration_curves(scores: DataFrame) -> DataFrame:
    """Fit a curve per model from valid rows with `p` and `label`, and return its knots (`model`, `p`, `calibrated_p`)."""
    score_counts = materialize(
        scores.groupBy("model", F.col("p").alias("low")).agg(
            F.count("*").alias("n"), F.count_if(is_install()).alias("installs")
        )
    )
    pools = with_range_id(score_counts, [F.col("low")]).withColumn("high", F.col("low"))
    for range_id in (
        F.col("_range"),
        F.expr(f"int(_range DIV {_RANGES_PER_MERGE})"),
        F.lit(0),
    ):
        pools = (
            pools.withColumn("_range", range_id)
            .groupBy("model", "_range")
            .applyInArrow(_pool_adjacent_violators, _POOLS_SCHEMA)
        )
    knots = F.explode(F.array_distinct(F.array("low", "high")))
    return pools.select(
        "model",
        knots.alias("p"),
        (F.col("installs") / F.col("n")).alias("calibrated_p"),
    )


def calibrate(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Add `calibrated_p` by linear interpolation, clamped at the curve's endpoints. Models without a curve use `p`."""
    knots = F.sort_array(F.collect_list(F.struct("p", "calibrated_p"))).alias(
        "_corners"
    )
    knots_by_model = materialize(curves.groupBy("model").agg(knots))
    max_knots = knots_by_model.agg(F.max(F.size("_corners"))).first()[0] or 0

    # Binary search for the last knot at or below `p`, unrolled so that Spark can generate code for it.
    p, knot_idx = F.col("p"), F.col("_place")
    joined = lookup_join(scores, knots_by_model, ["model"]).withColumn(
        "_place", F.lit(0)
    )
    for level in reversed(range(max_knots.bit_length())):
        candidate_idx = knot_idx + 2**level
        joined = joined.withColumn(
            "_place",
            F.when(F.get("_corners", candidate_idx)["p"] <= p, candidate_idx).otherwise(
                knot_idx
            ),
        )

    left = F.get("_corners", knot_idx)
    right = F.get("_corners", knot_idx + 1)
    increment = (
        (p - left["p"])
        / (right["p"] - left["p"])
        * (right["calibrated_p"] - left["calibrated_p"])
    )
    interpolated = F.when(
        (p > left["p"]) & right.isNotNull(),
        F.least(left["calibrated_p"] + increment, right["calibrated_p"]),
    )
    return joined.select(
        *scores.columns,
        F.coalesce(interpolated, left["calibrated_p"], p).alias("calibrated_p"),
    )


def _pool_adjacent_violators(group: pa.Table) -> pa.Table:
    """Merge adjacent pools until their install rates are strictly increasing. Rates are compared as exact fractions."""
    columns = ["low", "high", "n", "installs"]
    pools = []
    for low, high, n, installs in zip(
        *group.sort_by("low").select(columns).to_pydict().values()
    ):
        while pools and pools[-1][3] * n >= installs * pools[-1][2]:
            low, _, prev_n, prev_installs = pools.pop()
            n, installs = n + prev_n, installs + prev_installs
        pools.append((low, high, n, installs))
    group_keys = {name: group[name][: len(pools)] for name in ("model", "_range")}
    return pa.table(
        group_keys | {name: list(values) for name, values in zip(columns, zip(*pools))}
    )
