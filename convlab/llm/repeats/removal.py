"""Exact substring deduplication of a corpus using a sharded run-length index.

The corpus is too large for one task to index, but it can be partitioned: all occurrences of a substring fall in
stretches (minimizer runs) with the same anchor (minimizer hash). Stretches with a unique anchor are filtered out.
The rest are partitioned by anchor into shards of bounded size, where the index finds the exact window matches.

Two measures keep shards small however repetitive the corpus is. Only two copies of an identical stretch are
indexed, since further copies add no matches and are known to be full duplicates. Stretches whose anchor has too
many variants are split again with longer anchors, until the anchor covers the whole window if necessary.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import bind
from convlab.llm import corpus, kernels
from convlab.llm.corpus import join_on_key, merge_spans, span
from convlab.llm.repeats.index import Passages, RunLengthIndex
from convlab.llm.repeats.stretches import MAX_WINDOW_BYTES, split_by_minimizer
from convlab.operators.joins import lookup_join, salted_join
from convlab.workspace import Materializer, scratch, store

_LEAST_ANCHOR_BYTES = 8
_REFINEMENT = 16
# Route the anchors of a rarely duplicated passage to the same shard, so that their overlapping stretches are
# merged. These constants set the rarity threshold and the maximum length of such a passage.
_FEW_STRETCHES = 8
_PASSAGE_BYTES = 2**13


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, removed `spans` and `kept` bytes per input row.

    A byte is removed if it falls in a substring of length `min_bytes` that also starts at another position in the
    corpus, including overlapping positions in the same document. All occurrences are removed, and matches never
    cross document boundaries. Spans are UTF-8 byte offsets and may end mid-character, so `kept` is binary.
    `shard_bytes` affects only performance, not the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. IDs may be null or duplicated;
    a duplicate row counts as another occurrence of its text. Empty input produces an empty result.
    """
    if not _LEAST_ANCHOR_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {_LEAST_ANCHOR_BYTES} to {MAX_WINDOW_BYTES}"
        )
    texts = corpus.select_keyed_texts(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    with scratch(docs.sparkSession) as materialize:
        repeated_windows = _find_repeated_windows(
            texts, min_bytes, shard_bytes, materialize
        )
        repeated_spans = F.collect_set(
            span(F.col("start"), F.col("end") + min_bytes - 1)
        )
        removals = store(
            repeated_windows.groupBy("key").agg(
                merge_spans(repeated_spans).alias("spans")
            )
        )
    spans = F.coalesce("spans", F.array().cast(corpus.SPANS_TYPE))
    return join_on_key(texts, removals, "left").select(
        "key.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        bind(F.col("text"), lambda text: _remove_spans(text, spans)).alias("kept"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return corpus.concat_bytes(
        F.zip_with(starts, ends, lambda start, end: text.substr(start + 1, end - start))
    )


def _find_repeated_windows(
    texts: DataFrame, min_bytes: int, shard_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the ranges (`key`, `start`, `end`) of start positions of repeated substrings of length `min_bytes`."""
    segments = texts.withColumn("offset", F.lit(0))
    all_matches = None
    kmers_per_window = min_bytes - max(_LEAST_ANCHOR_BYTES, min_bytes // 4) + 1
    while True:
        stretches = materialize(
            split_by_minimizer(segments, min_bytes, kmers_per_window)
        )
        shared_anchors = (
            stretches.groupBy("anchor")
            .count()
            .filter(F.col("count") > 1)
            .select("anchor")
        )
        candidates = materialize(
            salted_join(stretches, shared_anchors, ["anchor"], "left_semi")
        )
        variants = materialize(
            candidates.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"),
                F.array_distinct(F.array(F.min("place"), F.max("place"))).alias(
                    "indexed"
                ),
            )
        )
        frequent_variants = variants.filter(F.col("copies") > 2).select(
            "anchor", "digest"
        )
        known_duplicates = salted_join(
            candidates, frequent_variants, ["anchor", "digest"], "left_semi"
        ).select("place.*")

        shard_capacity = max(
            _FEW_STRETCHES, shard_bytes // (min_bytes + kmers_per_window // 2)
        )
        passages = materialize(
            _cut_passages(
                texts,
                _assign_shards(
                    variants, shard_capacity, may_defer=kmers_per_window > 1
                ),
                min_bytes,
            )
        )
        matches = _find_long_matches(
            passages.filter(F.col("shard").isNotNull()), min_bytes
        ).union(known_duplicates)
        all_matches = matches if all_matches is None else all_matches.union(matches)
        segments = passages.filter(F.col("shard").isNull()).drop("shard")
        kmers_per_window = max(1, kmers_per_window // _REFINEMENT)
        if not segments.count():
            return all_matches
        # Limit the next shuffle to documents with deferred stretches.
        texts = lookup_join(
            texts, materialize(segments.select("key").distinct()), ["key"], "left_semi"
        )


def _assign_shards(
    variants: DataFrame, shard_capacity: int, may_defer: bool
) -> DataFrame:
    """Return the location and `shard` of each stretch to index. `shard` is null for deferred, oversized anchors."""
    anchor_stats = variants.groupBy("anchor").agg(
        F.sum(F.size("indexed")).alias("load"),
        F.min(F.col("indexed")[0]).alias("leader"),
    )
    n_stretches = variants.agg(F.sum(F.size("indexed"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_stretches / shard_capacity),
        variants.sparkSession.sparkContext.defaultParallelism,
    )
    passage_hash = F.xxhash64(
        "leader.key", F.floor(F.col("leader.start") / _PASSAGE_BYTES)
    )
    shard_key = F.when(F.col("load") <= _FEW_STRETCHES, passage_hash).when(
        (F.col("load") <= shard_capacity) | F.lit(not may_defer), F.xxhash64("anchor")
    )
    variants_with_stats = salted_join(variants, anchor_stats, ["anchor"])
    return variants_with_stats.select(
        F.pmod(shard_key, F.lit(n_shards)).alias("shard"), F.inline("indexed")
    )


def _cut_passages(texts: DataFrame, stretches: DataFrame, min_bytes: int) -> DataFrame:
    """Extract passages (`key`, `shard`, `offset`, `text`), merging adjacent stretches assigned to the same shard."""
    ranges_by_doc = (
        stretches.repartition("key")
        .groupBy("key", "shard")
        .agg(merge_spans(F.collect_list(F.struct("start", "end"))).alias("ranges"))
        .select("key", "shard", F.inline_outer("ranges"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("shard", "start", "end")).alias("wanted"))
    )

    def extract_passages(text: Column) -> Column:
        def extract_range(window_range: Column) -> Column:
            content = text.substr(
                window_range["start"] + 1,
                window_range["end"] - window_range["start"] + min_bytes - 1,
            )
            return F.struct(
                window_range["shard"].alias("shard"),
                window_range["start"].alias("offset"),
                content.alias("text"),
            )

        return F.transform("wanted", extract_range)

    return join_on_key(texts, ranges_by_doc).select(
        "key", F.inline_outer(bind(F.col("text"), extract_passages))
    )


def _find_long_matches(passages: DataFrame, min_bytes: int) -> DataFrame:
    def find_shard_matches(shard: pa.Table) -> pa.Table:
        shard_passages = Passages.of(
            *kernels.to_utf8_buffer(shard["text"].combine_chunks())
        )
        is_long_match = (
            RunLengthIndex.build(shard_passages).matching_statistics(shard_passages)
            >= min_bytes
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(shard_passages.starts, starts, side="right") - 1
        shift = (
            shard["offset"].to_numpy()[row_indices] - shard_passages.starts[row_indices]
        )
        doc_starts, doc_ends = (
            pa.array(positions + shift, pa.int32()) for positions in (starts, ends)
        )
        return pa.table(
            {
                "key": shard["key"].take(row_indices),
                "start": doc_starts,
                "end": doc_ends,
            }
        )

    return passages.groupBy("shard").applyInArrow(
        find_shard_matches, f"key {corpus.KEY_TYPE}, start int, end int"
    )
