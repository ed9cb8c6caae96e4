"""Feature hashing, which needs neither a vocabulary nor a shuffle, and hash collision reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import distinct_indices, index_counts, sparse_vector
from convlab.functions.hashing import bucket, hashed_features, positional_tokens
from convlab.schema import HASH_WIDTH, LEAK_FREE_FIELDS


def encode(
    clicks: DataFrame,
    keep_cols: Sequence[Column | str],
    tokens: Column | None = None,
    width: int = HASH_WIDTH,
) -> DataFrame:
    """Return `keep_cols` and hashed `features`. `tokens` defaults to the leak-free fields' positional tokens."""
    tokens = positional_tokens(LEAK_FREE_FIELDS) if tokens is None else tokens
    return clicks.select(*keep_cols, hashed_features(tokens, width).alias("features"))


def with_counts(examples: DataFrame) -> DataFrame:
    """Replace `features` with the `indices` of its nonzero buckets, in ascending order, and their `counts`."""
    return (
        examples.withColumn("indices", distinct_indices(F.col("features")))
        .withColumn("counts", index_counts(F.col("features"), F.col("indices")))
        .drop("features")
    )


def explode_buckets(examples: DataFrame) -> DataFrame:
    """Explode `features` into one row per nonzero bucket, with its index (`idx`) and count (`val`)."""
    entries = F.inline(F.arrays_zip("indices", "counts")).alias("idx", "val")
    return with_counts(examples).select("*", entries).drop("indices", "counts")


def with_vectors(examples: DataFrame, width: int = HASH_WIDTH) -> DataFrame:
    """Convert `features` to `pyspark.ml` sparse vectors."""
    vector = sparse_vector(F.lit(width), F.col("indices"), F.col("counts"))
    features_col = vector.alias("features", metadata={"ml_attr": {"num_attrs": width}})
    return with_counts(examples).select("*", features_col).drop("indices", "counts")


def token_counts(clicks: DataFrame, tokens: Column) -> DataFrame:
    """Return each distinct `token` with the number of rows (`n`) that contain it."""
    exploded = clicks.select(F.explode(F.array_distinct(tokens)).alias("token"))
    return exploded.groupBy("token").agg(F.count("*").alias("n"))


def token_buckets(
    clicks: DataFrame, tokens: Column, widths: Sequence[int]
) -> DataFrame:
    """Return `token_counts` with an `idx_<width>` bucket column per width. Each token is hashed once."""
    bucket_cols = (
        bucket(F.col("token"), width).alias(f"idx_{width}") for width in widths
    )
    return token_counts(clicks, tokens).select("token", *bucket_cols, "n")


def collision_report(
    clicks: DataFrame, tokens: Column, widths: Sequence[int]
) -> DataFrame:
    """Summarize bucket usage and collisions among the distinct tokens for each hash width."""
    bucket_structs = (
        F.struct(F.lit(width).alias("width"), F.col(f"idx_{width}").alias("idx"))
        for width in widths
    )
    bucket_loads = (
        token_buckets(clicks, tokens, widths)
        .select(F.inline(F.array(*bucket_structs)))
        .groupBy("width", "idx")
        .agg(F.count("*").alias("load"))
    )
    has_collision = F.col("load") > 1
    return bucket_loads.groupBy("width").agg(
        F.sum("load").alias("tokens"),
        F.count("*").alias("used_buckets"),
        F.count_if(has_collision).alias("shared_buckets"),
        F.sum(F.when(has_collision, F.col("load")).otherwise(0)).alias(
            "colliding_tokens"
        ),
        F.max("load").alias("max_load"),
    )


def find_ambiguous_tokens(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find positional tokens produced by two different fields, with row counts for each field and for both.

    This happens when a one-digit field position is a prefix of a two-digit one.
    """
    if len(fields) > 100:
        raise ValueError("with over 100 fields a token can have more than two sources")
    two_digit_positions = range(10, len(fields))
    candidate_positions = sorted(
        {*two_digit_positions, *(position // 10 for position in two_digit_positions)}
    )
    candidate_tokens = (
        clicks.select(positional_tokens(fields).alias("tokens"))
        # posexplode_outer stops Spark from inferring a non-empty filter that would compute the tokens twice more.
        .select(
            "tokens", F.posexplode_outer("tokens").alias("position", "token")
        ).filter(F.col("position").isin(candidate_positions))
    )
    is_two_digit = F.col("position") >= 10
    occurs_earlier = F.array_position("tokens", F.col("token")) <= F.col("position")
    return (
        candidate_tokens.groupBy("token")
        .agg(
            F.min("position").alias("low_no"),
            F.max("position").alias("high_no"),
            F.count_if(~is_two_digit).alias("low_rows"),
            F.count_if(is_two_digit).alias("high_rows"),
            F.count_if(is_two_digit & occurs_earlier).alias("both_rows"),
        )
        .filter(F.col("low_no") < F.col("high_no"))
    )
