"""Scoring with saved linear models and inspecting their weights.

Hashed models are stored as (`model`, `idx`, `weight`) rows, and one-hot models as (`field_no`, `field_value`,
`weight`) rows. Both store the intercept at index -1, and missing weights default to 0.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal
from convlab.functions.hashing import bucket
from convlab.functions.logistic import linear_margin, probability
from convlab.operators import onehot
from convlab.operators.hashed import token_counts
from convlab.operators.joins import lookup_join
from convlab.operators.running import top_k_per_group
from convlab.schema import HASH_WIDTH, INTERCEPT_INDEX
from convlab.workspace import materialize, store

INLINE_LIMIT_SETTING = "convlab.scoring.inlineWeights"
DEFAULT_INLINE_WEIGHTS = 300_000


def score_hashed(
    examples: DataFrame, weights: DataFrame, width: int = HASH_WIDTH
) -> DataFrame:
    """Return one row per example and `model`, with `margin` and `p` in place of `features`.

    If the models have at most `convlab.scoring.inlineWeights` buckets in total, they are inlined as a literal to
    avoid a shuffle. Larger models use a join, with the same result. Null features are treated as empty. An index
    outside `width` fails the query, because it means the example was hashed for a different model.
    """

    def validate_index(idx: Column) -> Column:
        return F.when(idx.between(0, width - 1), idx).otherwise(
            F.raise_error(f"a feature lies outside the width {width}")
        )

    examples = examples.withColumn(
        "features", F.transform(F.coalesce("features", F.array()), validate_index)
    )
    inline_limit = int(
        examples.sparkSession.conf.get(
            INLINE_LIMIT_SETTING, str(DEFAULT_INLINE_WEIGHTS)
        )
    )
    num_models, num_weights = weights.agg(
        F.count_distinct("model"), F.count("*")
    ).first()
    if max(num_models * (width + 1), num_weights) <= inline_limit:
        margins = _compute_margins_inline(examples, weights, width)
    else:
        margins = _compute_margins_with_join(examples, weights)
    return margins.withColumn("p", probability(F.col("margin")))


def _compute_margins_inline(
    examples: DataFrame, weights: DataFrame, width: int
) -> DataFrame:
    dense_weights = defaultdict(lambda: [0] * (width + 1))
    for model, idx, weight in weights.select("model", "idx", "weight").collect():
        vector = dense_weights[model]
        if INTERCEPT_INDEX <= idx < width:
            vector[idx + 1] = weight
    models = array_literal(
        [
            {"model": model, "weights": vector}
            for model, vector in dense_weights.items()
        ],
        "struct<model: string, weights: array<double>>",
    )

    def score_model(model: Column) -> Column:
        margin = linear_margin(F.col("features"), model["weights"])
        return F.struct(model["model"].alias("model"), margin.alias("margin"))

    return examples.select("*", F.inline(F.transform(models, score_model))).drop(
        "features"
    )


def _compute_margins_with_join(examples: DataFrame, weights: DataFrame) -> DataFrame:
    # Materialize so the generated row IDs stay stable across reads.
    indexed_examples = materialize(
        examples.withColumn("_row", F.monotonically_increasing_id())
    )
    passthrough_cols = [
        column for column in indexed_examples.columns if column != "features"
    ]
    weights_by_index = materialize(
        get_intercepts(weights)
        .unionByName(_get_bucket_weights(weights))
        .groupBy("idx")
        .agg(F.collect_list(F.struct("model", "weight")).alias("_models"))
    )
    terms = indexed_examples.select(
        *passthrough_cols,
        F.explode(F.array_prepend("features", INTERCEPT_INDEX)).alias("idx"),
    )
    return (
        lookup_join(terms, weights_by_index, ["idx"], "inner")
        .select(*passthrough_cols, F.inline("_models"))
        .groupBy(*passthrough_cols, "model")
        .agg(F.sum("weight").alias("margin"))
        .drop("_row")
    )


def score_onehot(
    clicks: DataFrame,
    fields: Sequence[str],
    weights: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return `key_cols`, `margin` and `p` per click. `key_cols` must identify a click; unseen values contribute 0."""
    intercept = (
        weights.filter(F.col("field_no") == INTERCEPT_INDEX)
        .agg(F.sum("weight"))
        .first()[0]
        or 0.0
    )
    terms = onehot.look_up(clicks, fields, weights, "weight", key_cols)
    margin = intercept + F.coalesce(F.sum("weight"), F.lit(0.0)) / onehot.copies(fields)
    return (
        terms.groupBy(*key_cols)
        .agg(margin.alias("margin"))
        .withColumn("p", probability(F.col("margin")))
    )


def score_onehot_models(
    clicks: DataFrame, fields: Sequence[str], weights: DataFrame, key: str
) -> DataFrame:
    """Return the `active` feature count, `margin` and `p` per click and `model`. `key` must be unique per click.

    Weights are grouped by feature first, so a single lookup covers all models.
    """
    is_intercept = (F.col("field_no") == INTERCEPT_INDEX) & (F.col("field_value") == "")
    entries = F.collect_list(F.struct("model", "weight", "active"))
    feature_weights = store(
        weights.withColumn("active", F.lit(1))
        .groupBy(*onehot.FEATURE)
        .agg(entries.alias("_weights"))
    )
    # Join each model's intercept on the first field, which is present for every click.
    intercepts = weights.groupBy("model").agg(
        F.sum(F.when(is_intercept, F.col("weight")).otherwise(0.0)).alias("weight")
    )
    grouped_intercepts = intercepts.withColumns(
        {"field_no": F.lit(0), "active": F.lit(0)}
    ).groupBy("field_no")
    click_weights = onehot.look_up(clicks, fields, feature_weights, "_weights", [key])
    terms = lookup_join(
        click_weights,
        materialize(grouped_intercepts.agg(entries.alias("_intercepts"))),
        ["field_no"],
    )
    return (
        terms.select(
            key,
            F.inline_outer(
                F.coalesce(
                    F.concat("_intercepts", "_weights"), "_intercepts", "_weights"
                )
            ),
        )
        .filter(F.col("model").isNotNull())
        .groupBy(key, "model")
        .agg(
            F.sum("active").cast("int").alias("active"), F.sum("weight").alias("margin")
        )
        .withColumn("p", probability(F.col("margin")))
    )


def _get_bucket_weights(weights: DataFrame) -> DataFrame:
    return weights.filter(F.col("idx") > INTERCEPT_INDEX).select(
        "model", "idx", "weight"
    )


def get_intercepts(weights: DataFrame) -> DataFrame:
    """Return one intercept row per model, defaulting to weight 0 if none is stored."""
    intercept_weight = F.when(
        F.col("idx") == INTERCEPT_INDEX, F.col("weight")
    ).otherwise(0.0)
    return weights.groupBy("model").agg(
        F.lit(INTERCEPT_INDEX).alias("idx"), F.sum(intercept_weight).alias("weight")
    )


def get_smallest_weights(weights: DataFrame, k: int = 5) -> DataFrame:
    """Return each model's intercept at `place` 0, followed by its `k` smallest signed weights."""
    smallest = top_k_per_group(
        _get_bucket_weights(weights), ["model"], ["weight", "idx"], k
    )
    combined = (
        get_intercepts(weights).withColumn("place", F.lit(0)).unionByName(smallest)
    )
    return combined.select("model", "place", "idx", "weight")


def get_extreme_weight_tokens(
    weights: DataFrame,
    clicks: DataFrame,
    tokens: Column,
    k: int = 5,
    width: int = HASH_WIDTH,
) -> DataFrame:
    """Return the tokens in each model's `k` lowest- and highest-weighted buckets, using '' for empty buckets."""
    lowest, highest = (
        top_k_per_group(
            _get_bucket_weights(weights), ["model"], [order, "idx"], k
        ).withColumn("side", F.lit(side))
        for side, order in (("low", F.asc("weight")), ("high", F.desc("weight")))
    )
    entries = F.collect_list(F.struct("model", "side", "weight")).alias("uses")
    extreme_buckets = materialize(
        lowest.unionByName(highest).groupBy("idx").agg(entries)
    )
    # With a nullable join key, Spark would push a null filter below the aggregation and hash every token occurrence.
    bucketed_tokens = token_counts(clicks, tokens).withColumn(
        "idx", F.coalesce(bucket(F.col("token"), width), F.lit(0))
    )
    matched_tokens = materialize(
        lookup_join(bucketed_tokens, extreme_buckets, ["idx"], "inner")
    )
    empty_buckets = extreme_buckets.join(
        matched_tokens.select("idx").distinct(), "idx", "left_anti"
    )
    return (
        matched_tokens.unionByName(
            empty_buckets.withColumns({"token": F.lit(""), "n": F.lit(0)})
        )
        .select("*", F.inline("uses"))
        .select("model", "side", "idx", "weight", "token", "n")
    )
