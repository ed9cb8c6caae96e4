"""Single-pass estimates using mergeable sketches, for logs where exact reports are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal
from convlab.operators.sampling import is_install

# The relative rank error of a sketch's percentiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Number of percentiles summarizing each sketch. Including sketch error, any proportion is off by less than 0.0004.
_SUMMARY_POINTS = 2_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_COUNT_BITS = 14
# Bounds the count error at 0.05% of the rows.
_TRACKED_VALUES = 4_096
_TASKS_PER_MERGER = 512


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges all of a group's per-task sketches."""
    return F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGER}").alias("merger")


def _build_quantile_summary(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize each group's score distribution as weighted points (`p`, `weight`).

    A group's weights sum to its row count times `_SUMMARY_POINTS`. This scaling keeps all sums exact.
    """
    midpoints = array_literal(
        [(point + 0.5) / _SUMMARY_POINTS for point in range(_SUMMARY_POINTS)], "double"
    )
    return (
        scores.select(*group_cols, "p", _merge_salt())
        .groupBy(*group_cols, "merger")
        .agg(
            F.count("*").alias("weight"),
            F.percentile_approx("p", midpoints, _QUANTILE_ACCURACY).alias("points"),
        )
        .select(*group_cols, "weight", F.explode("points").alias("p"))
    )


def approximate_score_quantiles(
    scores: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's approximate scores at `percentiles` (1 to 100), along with its exact row count."""
    window = Window.partitionBy(*group_cols)
    points = (
        _build_quantile_summary(scores, group_cols)
        .groupBy(*group_cols, "p")
        .agg(F.sum("weight").alias("weight"))
    )
    points = points.withColumns(
        {
            "upto": F.sum("weight").over(window.orderBy("p")),
            "all": F.sum("weight").over(window),
        }
    )
    prev_cdf = (F.col("upto") - F.col("weight")) / F.col("all")
    cdf = F.col("upto") / F.col("all")
    matched_pcts = F.filter(
        array_literal(percentiles, "int"),
        lambda pct: (prev_cdf < pct / 100) & (pct / 100 <= cdf),
    )
    return points.select(
        *group_cols,
        F.explode(matched_pcts).alias("pct"),
        F.expr(f"all DIV {_SUMMARY_POINTS} AS n"),
        "p",
    )


def _build_roc_segments(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build ROC segments from the quantile summary, each with width `run`, height `rise` and endpoint (`fp`, `tp`)."""
    segments = (
        _build_quantile_summary(scores, [*group_cols, "label"])
        .groupBy(*group_cols, "p")
        .agg(
            F.sum(F.when(is_install(), F.col("weight")).otherwise(0)).alias("rise"),
            F.sum(F.when(~is_install(), F.col("weight")).otherwise(0)).alias("run"),
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy(F.desc("p"))
    return segments.withColumns(
        {
            "tp": F.sum("rise").over(running_window),
            "fp": F.sum("run").over(running_window),
        }
    )


def approximate_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return exact `n` and `installs`, and `auc` to within 0.001, even for tied or tightly clustered scores."""
    area = F.sum(F.col("run") * (F.col("tp") - F.col("rise") / 2))
    max_area = F.max("tp").cast("double") * F.max("fp")
    return (
        _build_roc_segments(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr(f"max(tp + fp) DIV {_SUMMARY_POINTS}").alias("n"),
            F.expr(f"max(tp) DIV {_SUMMARY_POINTS}").alias("installs"),
            F.try_divide(F.least(area, max_area), max_area).alias("auc"),
        )
    )


def approximate_roc_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate the `tpr` at each integer `fpr_percent` for groups that contain both labels."""
    window = Window.partitionBy(*group_cols)
    segments = (
        _build_roc_segments(scores, group_cols)
        .withColumns(
            {
                "installs": F.sum("rise").over(window),
                "others": F.sum("run").over(window),
            }
        )
        .filter("installs > 0 AND others > 0")
    )
    # Interpolate each segment at every integer FPR percentage it spans, then take the maximum TPR per percentage.
    first_pct = F.expr("(100 * (fp - run) + others - 1) DIV others")
    last_pct = F.expr("100 * fp DIV others")
    points = segments.withColumn(
        "percent",
        F.explode(F.when(first_pct <= last_pct, F.sequence(first_pct, last_pct))),
    )
    remaining_fraction = F.expr(
        "coalesce(try_divide(100 * fp - percent * others, 100 * run), 0)"
    )
    tpr = F.max((F.col("tp") - F.col("rise") * remaining_fraction) / F.col("installs"))
    return points.groupBy(
        *group_cols, F.col("percent").cast("int").alias("fpr_percent")
    ).agg(tpr.alias("tpr"))


def _build_field_sketches(
    clicks: DataFrame, fields: Sequence[str], group_cols: Sequence[str], sketch_sql: str
) -> DataFrame:
    """Return `rows` and a `sketch` per `field_no`, group and salt. `sketch_sql` is a SQL aggregate over `{value}`.

    Fields are sketched as separate columns and then unpivoted. Grouping by field would exceed the number of
    groups Spark keeps sketches for in memory, triggering a fallback to sort-based aggregation.
    """
    sketch_exprs = ", ".join(
        sketch_sql.format(value=f"coalesce(`{field}`, '')") for field in fields
    )
    return (
        clicks.select(*fields, *group_cols, _merge_salt())
        .groupBy(*group_cols, "merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"array({sketch_exprs})").alias("sketches"),
        )
        .select(
            *group_cols, "rows", F.posexplode("sketches").alias("field_no", "sketch")
        )
    )


def estimate_vocabulary_growth(
    clicks: DataFrame, fields: Sequence[str], date_col: str
) -> DataFrame:
    """Estimate each field's cumulative distinct count (`levels`) up to and including each date in `date_col`."""
    # Hash the values first because the sketch ignores empty strings, which are a valid category here.
    partial = _build_field_sketches(
        clicks,
        fields,
        [date_col],
        f"hll_sketch_agg(xxhash64({{value}}), {_DISTINCT_COUNT_BITS})",
    )
    daily = partial.groupBy("field_no", date_col).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("field_no").orderBy(date_col)
    )
    return daily.select(
        "field_no", date_col, F.hll_sketch_estimate(cumulative_sketch).alias("levels")
    )


def find_frequent_features(
    clicks: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return each field's values whose estimated count `n` is at least `min_share` of the rows."""
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"min_share must lie from 0.001 to 1, not {min_share}")
    partial = _build_field_sketches(
        clicks, fields, [], f"approx_top_k_accumulate({{value}}, {_TRACKED_VALUES})"
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_VALUES}), {int(2 / min_share)})"
    return (
        partial.groupBy("field_no")
        .agg(F.sum("rows").alias("rows"), F.expr(top_k_sql).alias("top"))
        .select("field_no", "rows", F.inline("top").alias("field_value", "n"))
        .filter(F.col("n") >= min_share * F.col("rows"))
        .drop("rows")
    )
