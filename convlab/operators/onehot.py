"""One-hot encoding. A feature is a (`field_no`, `field_value`) pair.

The cardinality of time and ID fields grows with the log, so the vocabulary is always a table, never a dict.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal
from convlab.functions.text import null_to_empty
from convlab.operators.joins import broadcast_limit, estimate_row_bytes
from convlab.operators.running import with_dense_index
from convlab.operators.sampling import is_install
from convlab.workspace import materialize

FEATURE = ("field_no", "field_value")

# Hot values are the most frequent values in a sample. Sampling only affects the join strategy, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_CLICKS = 2
_MAX_HOT_VALUES = 100_000


def explode_features(
    clicks: DataFrame, fields: Sequence[str], keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per click and field with `keep_cols`, `field_no` and `field_value`. Null values become ''."""
    exploded = clicks.select(*keep_cols, F.posexplode(F.array(*fields)).alias(*FEATURE))
    return exploded.withColumn("field_value", null_to_empty("field_value"))


def copies(fields: Sequence[str]) -> Column:
    """Count a click's input rows, duplicates included, when regrouping exploded features by click."""
    return F.expr(f"count(*) DIV {len(fields)}")


def collect_by_field(value_col: str, fields: Sequence[str]) -> Column:
    """Collect the numeric `value_col` into an array in field order when regrouping exploded features by click.

    Unlike `collect_list`, this uses a fixed-size aggregation buffer, so the aggregation needs no sort.
    """
    elements = ", ".join(
        f"max(if(field_no = {field_no}, {value_col}, NULL))"
        for field_no in range(len(fields))
    )
    return F.expr(f"array({elements})")


def feature_counts(
    clicks: DataFrame, fields: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n`) and `installs` per feature in labelled clicks."""
    return (
        explode_features(clicks, fields, [*group_cols, "label"])
        .groupBy(*FEATURE, *group_cols)
        .agg(F.count("*").alias("n"), F.count_if(is_install()).alias("installs"))
    )


def build_vocabulary(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Index the distinct features from 0 in hash order, independent of input order and partitioning."""
    features = materialize(explode_features(clicks, fields).distinct())
    return with_dense_index(features, [F.xxhash64(*FEATURE)])


def find_vocabulary_additions(
    vocabulary: DataFrame,
    clicks: DataFrame,
    fields: Sequence[str],
    delivery_date: Column,
) -> DataFrame:
    """Return the features missing from `vocabulary`, assigning the next free indices in `first_date` order.

    `clicks` may span any number of deliveries; the result is the same as adding them one at a time.
    """
    first_seen = (
        explode_features(clicks, fields, [delivery_date.alias("first_date")])
        .groupBy(*FEATURE)
        .agg(F.min("first_date").alias("first_date"))
    )
    new_features = materialize(first_seen.join(vocabulary, list(FEATURE), "left_anti"))
    return with_dense_index(
        new_features,
        [F.unix_date("first_date"), F.xxhash64(*FEATURE)],
        vocabulary.count(),
    )


def look_up(
    clicks: DataFrame,
    fields: Sequence[str],
    lookup: DataFrame,
    value_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per click and field: `keep_cols`, `field_no` and `value_col` from `lookup` (null if unmatched).

    If `lookup` is within the broadcast limit, it is broadcast in full. Otherwise, its smallest fields and the hot
    values of the other fields are broadcast, and only the remaining values use a shuffle join. Apart from sampling,
    `clicks` is read once.
    """
    lookup = lookup.filter(F.col("field_no").between(0, len(fields) - 1)).select(
        *FEATURE, value_col
    )
    large_fields = _get_large_fields(lookup)
    if not large_fields:
        joined = explode_features(clicks, fields, keep_cols).join(
            F.broadcast(lookup), list(FEATURE), "left"
        )
        return joined.select(*keep_cols, "field_no", value_col)

    is_large = F.col("field_no").isin(large_fields)
    hot_rows = _get_hot_key_rows(
        clicks, fields, lookup, is_large, broadcast_limit(clicks.sparkSession) // 2
    )
    routed_clicks = _resolve_broadcast_features(
        clicks, fields, hot_rows, keep_cols, large_fields
    )

    # Attach a click's broadcast values (`_settled`) to its first shuffle feature (`_open`) only.
    # A click with no shuffle features gets a placeholder join key that matches nothing.
    shuffle_input = routed_clicks.select(
        "_click", "_settled", F.posexplode_outer("_open")
    ).select(
        "_click",
        F.when(F.zeroifnull("pos") == 0, F.col("_settled")).alias("_settled"),
        F.coalesce("col.field_no", F.lit(len(fields))).alias("field_no"),
        F.coalesce("col.field_value", F.hash("_click").cast("string")).alias(
            "field_value"
        ),
    )
    shuffle_joined = shuffle_input.join(
        lookup.filter(is_large).hint("merge"), list(FEATURE), "left"
    )
    # Position 0 represents the feature resolved by the shuffle join. One broadcast join below resolves the rest.
    values = F.array_prepend(
        F.coalesce("_settled", F.array()), F.lit(None).cast("string")
    )
    is_shuffle_feature = F.col("pos") == 0
    exploded = (
        shuffle_joined.select(
            "_click",
            "field_no",
            F.col(value_col).alias("_answer"),
            F.posexplode(values),
        )
        .filter(
            F.when(is_shuffle_feature, F.col("field_no") < len(fields)).otherwise(
                F.col("col").isNotNull()
            )
        )
        .select(
            "_click",
            F.when(is_shuffle_feature, F.col("field_no"))
            .otherwise(F.col("pos") - 1)
            .alias("field_no"),
            F.col("col").alias("field_value"),
            F.when(is_shuffle_feature, F.col("_answer")).alias("_answer"),
        )
    )
    joined = exploded.join(
        F.broadcast(materialize(lookup.filter(~is_large).unionByName(hot_rows))),
        list(FEATURE),
        "left",
    )
    return joined.select(
        "_click.*", "field_no", F.coalesce("_answer", value_col).alias(value_col)
    )


def look_up_by_size(
    clicks: DataFrame,
    fields: Sequence[str],
    lookup: DataFrame,
    value_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return the same rows as `look_up`, joining the small and large fields separately.

    This reads `clicks` twice, but keeps the small fields' values out of the large fields' shuffle.
    """
    large_fields = _get_large_fields(
        lookup.filter(F.col("field_no").between(0, len(fields) - 1)).select(
            *FEATURE, value_col
        )
    )
    small_fields = [
        field_no for field_no in range(len(fields)) if field_no not in large_fields
    ]

    def look_up_subset(field_nos: Sequence[int]) -> DataFrame:
        field_no_array = array_literal(field_nos, "int")
        renumbered = lookup.withColumn(
            "field_no",
            F.array_position(field_no_array, F.col("field_no")).cast("int") - 1,
        )
        joined = look_up(
            clicks,
            [fields[field_no] for field_no in field_nos],
            renumbered,
            value_col,
            keep_cols,
        )
        return joined.withColumn("field_no", field_no_array[F.col("field_no")])

    return reduce(
        DataFrame.union,
        (
            look_up_subset(field_nos)
            for field_nos in (small_fields, large_fields)
            if field_nos
        ),
    )


def _get_large_fields(lookup: DataFrame) -> list[int]:
    """Return the numbers of the fields too large to broadcast, or an empty list if all of `lookup` fits.

    Otherwise, the smallest fields share half the broadcast limit and all remaining fields count as large.
    """
    max_bytes = broadcast_limit(lookup.sparkSession)
    field_sizes = dict(
        lookup.groupBy("field_no").agg(F.sum(estimate_row_bytes(lookup))).collect()
    )
    if sum(field_sizes.values()) <= max_bytes:
        return []
    sorted_fields = sorted(field_sizes, key=field_sizes.get)
    return [
        field_no
        for field_no, total in zip(
            sorted_fields, accumulate(map(field_sizes.get, sorted_fields))
        )
        if total > max_bytes // 2
    ]


def _get_hot_key_rows(
    clicks: DataFrame,
    fields: Sequence[str],
    lookup: DataFrame,
    predicate: Column,
    max_bytes: int,
) -> DataFrame:
    """Return the `lookup` rows for the most frequent features matching `predicate`, up to `max_bytes` in total.

    Features missing from `lookup` are included with null lookup values.
    """
    counts = (
        explode_features(clicks.sample(_SAMPLE_FRACTION, seed=0), fields)
        .filter(predicate)
        .groupBy(*FEATURE)
        .count()
    )
    hot_features = (
        counts.filter(F.col("count") >= _MIN_SAMPLED_CLICKS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_VALUES)
    )
    hot_rows = materialize(
        hot_features.join(lookup.filter(predicate).hint("merge"), list(FEATURE), "left")
    )
    bytes_by_count = dict(
        sorted(
            hot_rows.groupBy("count").agg(F.sum(estimate_row_bytes(lookup))).collect(),
            reverse=True,
        )
    )
    counts_within_limit = [
        count
        for count, total in zip(bytes_by_count, accumulate(bytes_by_count.values()))
        if total <= max_bytes
    ]
    return hot_rows.filter(
        F.col("count") >= counts_within_limit[-1]
        if counts_within_limit
        else F.lit(False)
    ).drop("count")


def _resolve_broadcast_features(
    clicks: DataFrame,
    fields: Sequence[str],
    hot_rows: DataFrame,
    keep_cols: Sequence[str],
    large_fields: Sequence[int],
) -> DataFrame:
    """Split each click's features between the broadcast join and the shuffle join.

    Returns `_click` (a struct of `keep_cols`), `_settled` (the values covered by the broadcast, indexed by field)
    and `_open` (the features that need the shuffle join). Field and value form a single join key, so all
    `large_fields` reuse the same broadcast of hot keys.
    """
    hot_keys = hot_rows.select(F.concat_ws(":", *FEATURE))
    df = clicks.select(
        F.struct(*keep_cols).alias("_click"),
        *(
            null_to_empty(field).alias(f"_value{field_no}")
            for field_no, field in enumerate(fields)
        ),
    )
    broadcast_values = [F.col(f"_value{field_no}") for field_no in range(len(fields))]
    shuffle_features = []
    for field_no in large_fields:
        key = F.col(f"_key{field_no}")
        value = broadcast_values[field_no]
        df = df.join(
            F.broadcast(hot_keys.toDF(f"_key{field_no}")),
            key == F.concat(F.lit(f"{field_no}:"), value),
            "left",
        )
        broadcast_values[field_no] = F.when(key.isNotNull(), value)
        shuffle_features.append(
            F.when(
                key.isNull(),
                F.struct(F.lit(field_no).alias("field_no"), value.alias("field_value")),
            )
        )
    return df.select(
        "_click",
        F.array(*broadcast_values).alias("_settled"),
        F.array_compact(F.array(*shuffle_features)).alias("_open"),
    )


def encode(
    clicks: DataFrame,
    fields: Sequence[str],
    vocabulary: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return one row per click with `key_cols`, its row count (`copies`) and ascending indices (`features`).

    `key_cols` must uniquely identify a click. Out-of-vocabulary values are dropped; a click with no known
    values gets an empty array.
    """
    indexed = look_up(clicks, fields, vocabulary, "idx", key_cols)
    grouped = indexed.groupBy(*key_cols).agg(
        copies(fields).alias("copies"),
        collect_by_field("idx", fields).alias("features"),
    )
    return grouped.withColumn(
        "features", F.sort_array(F.array_except("features", F.array(F.lit(None))))
    )
