"""Exact deduplication by a tree merge of sorted digest runs, using only built-in functions.

Each input partition is a leaf of a binomial tree with radix `fan_in` and stores its digests as sorted runs.
In each round, the runs of a subtree are merged into its first partition, keeping the entry with the smallest id
for each text. A merge therefore sees a text at most `fan_in` times, regardless of its number of duplicates.
The digest space is range-partitioned into slices with one run each, so run size is independent of corpus size,
even at the root, and every round is distributed across the whole cluster.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import bind
from convlab.llm.corpus import join_on_key, select_keyed_texts, index_range
from convlab.operators.joins import salted_join, shuffle_partitions
from convlab.workspace import scratch, store

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_ENTRIES_PER_RUN = 4096
_SLICES_PER_PARTITION = 8


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, length and checksum."""


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 8,
    compare_texts: bool = True,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's binary `digest` for each input row.

    Texts are compared after `normalize_whitespace`. Two entries merge only if their digest, length and an
    independent checksum all match. With `compare_texts`, a final step also compares the texts in each group
    byte for byte. This is the only step that shuffles text, and it may raise `DigestCollisionError`.

    Null texts are treated as empty, and empty texts form a regular group. Exactly one row per group is kept,
    even with duplicate ids or identical rows. Null ids sort last when choosing that row. Empty input produces
    an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized = select_keyed_texts(docs).withColumn(
        "text", normalize_whitespace(F.col("text"))
    )
    fingerprint = F.struct(
        digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("length"),
        F.xxhash64("text").alias("checksum"),
    )
    with scratch(docs.sparkSession) as materialize:
        hashed_docs = materialize(
            normalized.select(
                "key",
                fingerprint.alias("identity"),
                F.spark_partition_id().alias("holder"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        members = store(
            salted_join(
                hashed_docs, _tree_merge(hashed_docs, fan_in), ["identity"]
            ).select(
                "key",
                "identity",
                "group_size",
                F.col("keeper.doc_id").alias("keep_id"),
                (F.col("serial") == F.col("keeper.serial")).alias("kept"),
            )
        )
    if compare_texts:
        _check_digest_collisions(docs, members)
    return members.select(
        "key.doc_id", "keep_id", "group_size", "kept", "identity.digest"
    )


def _tree_merge(hashed_docs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the per-partition runs and return the root's entries: `identity`, `keeper` and `group_size`."""
    row_count, max_partition_id = hashed_docs.agg(F.count("*"), F.max("holder")).first()
    n_slices = max(
        math.ceil(row_count / _ENTRIES_PER_RUN),
        _SLICES_PER_PARTITION * shuffle_partitions(hashed_docs),
    )
    leading_bits = F.conv(F.hex(F.substring("identity.digest", 1, 4)), 16, 10).cast(
        "bigint"
    )
    candidate = F.struct(
        F.col("key.doc_id").isNull().alias("unnamed"), "key.doc_id", "serial"
    )
    runs = (
        hashed_docs.groupBy("holder", "identity")
        .agg(F.min(candidate).alias("keeper"), F.count("*").alias("group_size"))
        .groupBy("holder", F.shiftright(leading_bits * n_slices, 32).alias("slice"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("identity", "keeper", "group_size"))
            ).alias("run")
        )
    )
    subtree_size = 1
    while subtree_size <= (max_partition_id or 0):
        subtree_size *= fan_in
        parent = (F.col("holder") - F.col("holder") % subtree_size).alias("holder")
        runs = runs.groupBy(parent, "slice").agg(
            merge_runs(F.collect_list("run")).alias("run")
        )
    return runs.select(F.inline("run"))


def merge_runs(runs: Column) -> Column:
    """Merge an array of sorted runs into one, with the minimum `keeper` and total `group_size` per `identity`."""

    def deduplicate(entries: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return ~entries[index]["identity"].eqNullSafe(
                F.get(entries, index - 1)["identity"]
            )

        def merge_group(start: Column, next_start: Column) -> Column:
            group = F.slice(
                entries, start + 1, F.coalesce(next_start, F.size(entries)) - start
            )
            total = F.aggregate(
                group,
                F.lit(0).cast("bigint"),
                lambda acc, entry: acc + entry["group_size"],
            )
            return entries[start].withField("group_size", total)

        return bind(
            F.filter(index_range(F.size(entries)), is_group_start),
            lambda starts: F.transform(
                starts,
                lambda start, index: merge_group(start, F.get(starts, index + 1)),
            ),
        )

    # Struct arrays are sorted with a natural merge sort, which detects the presorted runs and only merges them.
    return bind(F.sort_array(F.flatten(runs)), deduplicate)


def _check_digest_collisions(docs: DataFrame, members: DataFrame) -> None:
    duplicates = (
        members.filter(F.col("group_size") > 1).select("key", "identity").distinct()
    )
    collision_summary = (
        join_on_key(select_keyed_texts(docs), duplicates)
        .select(
            "identity", "key.doc_id", normalize_whitespace(F.col("text")).alias("text")
        )
        .groupBy("identity")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.min("text") != F.max("text")).alias("differ"),
        )
        .filter("differ")
        .agg(F.count("*"), F.min("doc_id"))
    )
    n_collisions, example_doc_id = collision_summary.first()
    if n_collisions:
        raise DigestCollisionError(
            f"{n_collisions} groups hold different texts, among them that of document {example_doc_id}"
        )
