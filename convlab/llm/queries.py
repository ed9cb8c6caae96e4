"""Queries that take `(spark, data_dir)` and run each operator over a data directory with default parameters.

Long outputs are reduced to digests. A `<NAME>_SQL` constant holds the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.llm.backoff import score_documents
from convlab.llm.corpus import covered_length
from convlab.llm.decontamination import find_contamination
from convlab.llm.exact_dedup import find_exact_duplicates
from convlab.llm.jaccard.join import cluster_near_duplicates
from convlab.llm.line_dedup import deduplicate_lines
from convlab.llm.packing.sequences import chunk_documents, pack_chunks
from convlab.llm.pii.detection import find_personal_data
from convlab.llm.quality.classifier import (
    is_held_out,
    score_quality,
    train_quality_model,
)
from convlab.llm.repeats.removal import remove_repeats
from convlab.llm.tables import read_benchmark, read_documents, read_labels
from convlab.llm.tokenizing import SharedTokenizer


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(tidy) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS tidy FROM documents)
WINDOW same AS (PARTITION BY tidy)
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: the number of words covered and the matched items."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        covered_length(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


BENCHMARK_DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, within an edit distance of 5% or two edits."""
    return deduplicate_lines(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's `certain` PII spans, plus all of its spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(entity_type: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == entity_type))
            .cast("bigint")
            .alias(f"n_{entity_type}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(entity_type) for entity_type in ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the `held_out` third."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    model = train_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    chunks = chunk_documents(read_documents(spark, data_dir), SharedTokenizer(spark))
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Stupid Backoff score and perplexity from the trigram counts of all other documents."""
    return score_documents(read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
