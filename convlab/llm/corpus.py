"""Shared helpers for reading document tables and joining operator results back to the input rows."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import bind

KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a join key from the document ID and text hash. Using a struct makes the join null-safe."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`."""
    return docs_df.select(doc_id(), text_or_empty())


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select `key` and `text`."""
    return docs_df.select(row_key(), text_or_empty())


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct to avoid name collisions with operator columns."""
    return docs_df.select(row_key(), F.struct("*").alias("row"))


def join_on_key(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows to a narrow table with one row per `key`. A shuffle hash join avoids sorting the texts."""
    return df.join(lookup_df.hint("shuffle_hash"), "key", how)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. ASCII-only text uses the faster `lower`."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes; appending one at a time would copy O(n^2) elements."""

    def combine_at_stride(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda v: F.aggregate(
            index_range(F.ceil(F.log2(F.size(v))).cast("int")), v, combine_at_stride
        ),
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. Null input gives an empty array."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        # With starts and ends both sorted, there is a gap wherever a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    merged = bind(
        F.sort_array(spans["start"]),
        lambda s: bind(F.sort_array(spans["end"]), lambda e: merge_sorted_bounds(s, e)),
    )
    return F.coalesce(merged, F.array().cast(SPANS_TYPE))


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts only reinterpret the bytes, which need not be valid UTF-8."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
