"""Joins that mitigate key skew by broadcasting or salting hot keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_SETTING = "convlab.join.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_VALUE = 16
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 3
_SALTS_PER_PARTITION = 4


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size of each row of `df` in bytes."""
    return F.lit(
        sum(
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and check whether its size is within the session's `convlab.join.broadcastBytes`."""
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each fact row to its `lookup` row on `join_keys`; `how` is inner, left, left_semi or left_anti.

    A small lookup table is broadcast, so `facts` is not shuffled. For a large one, only the hot key rows
    are broadcast, so the remaining fact rows shuffle without skew. Both inputs may be read more than
    once: materialize any input that is expensive to compute.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)

    key_counts = _sample_hot_keys(facts, join_keys)
    hot_hashes = list(key_counts)
    while hot_hashes and not fits_broadcast(
        lookup.filter(_key_hash_in(join_keys, hot_hashes))
    ):
        hot_hashes = hot_hashes[: len(hot_hashes) // 4]
    if not hot_hashes:
        return _join_with_salts(
            facts, lookup, join_keys, how, _group_keys_by_salt_count(facts, key_counts)
        )
    is_hot = _key_hash_in(join_keys, hot_hashes)
    hot_joined = facts.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), join_keys, how
    )
    salt_groups = _group_keys_by_salt_count(
        facts, dict(list(key_counts.items())[len(hot_hashes) :])
    )
    return hot_joined.unionByName(
        _join_with_salts(facts.filter(~is_hot), lookup, join_keys, how, salt_groups)
    )


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their fact rows across several tasks.

    The matching rows of `other`, possibly many per key, are replicated to each of those tasks. `how` is as in
    `lookup_join`. Nothing is broadcast; `facts` is read up to three times. Setting `strategy` to shuffle_hash
    avoids both sorts and works well when `other` has one narrow row per key.
    """
    return _join_with_salts(
        facts,
        other,
        join_keys,
        how,
        _group_keys_by_salt_count(facts, _sample_hot_keys(facts, join_keys)),
        strategy,
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_keys_by_salt_count(
    facts: DataFrame, key_counts: Mapping[int, int]
) -> dict[int, list[int]]:
    """Group key hashes by salt count: a power of two that limits each salt to a fraction of an average partition."""
    salt_groups = defaultdict(list)
    if key_counts:
        sample_size = facts.sample(_SAMPLE_FRACTION, seed=0).count()
        rows_per_salt = max(
            _SAMPLED_ROWS_PER_SALT,
            sample_size / (_SALTS_PER_PARTITION * shuffle_partitions(facts)),
        )
        for key_hash, count in key_counts.items():
            if count > rows_per_salt:
                salt_groups[2 ** math.ceil(math.log2(count / rows_per_salt))].append(
                    key_hash
                )
    return salt_groups


def _join_with_salts(
    facts: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str,
    salt_groups: Mapping[int, Sequence[int]],
    strategy: str = "merge",
) -> DataFrame:
    if not salt_groups:
        return facts.join(other.hint(strategy), list(join_keys), how)
    num_salts = F.coalesce(
        *(
            F.when(_key_hash_in(join_keys, hashes), count)
            for count, hashes in salt_groups.items()
        ),
        F.lit(1),
    )
    # Derive the salt from the row's content so that partitioning is deterministic across stage retries.
    salt = F.when(
        num_salts > 1, F.pmod(F.xxhash64(F.struct("*")), num_salts).cast("int")
    ).otherwise(0)
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicated.hint(strategy), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size of a value in a hash table, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, element: acc + _estimate_value_bytes(element, element_type),
            )
        case StructType():
            payload_bytes = F.lit(
                sum(
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                )
            )
        case AtomicType():
            return _BYTES_PER_VALUE
        case _:
            payload_bytes = F.octet_length(value.cast("string"))
    return _BYTES_PER_VALUE + F.coalesce(payload_bytes, F.lit(0))


def _key_hash(join_keys: Sequence[str]) -> str:
    # Cast to string so that an int key on one side and a bigint key on the other get the same hash.
    return "xxhash64({})".format(
        ", ".join(f"CAST(`{key}` AS STRING)" for key in join_keys)
    )


def _key_hash_in(join_keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return F.expr(
        "{} IN ({})".format(
            _key_hash(join_keys), ", ".join(f"{value}L" for value in hashes)
        )
    )


def _sample_hot_keys(facts: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Return sampled row counts by key hash, most frequent first. Omitted keys are too rare to skew a partition.

    Sampling only affects the join strategy for a key, never the join result.
    """
    key_counts = (
        facts.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(F.expr(_key_hash(join_keys)).alias("hash"))
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS).orderBy(
        F.desc("count")
    )
    return dict(
        hot_keys.take(
            max(_MAX_HOT_KEYS, _SALTS_PER_PARTITION * shuffle_partitions(facts))
        )
    )
