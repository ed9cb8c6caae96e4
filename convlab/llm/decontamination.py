"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

A text's fingerprints are the minimum k-gram hash of each sliding window of w hashes (Schleimer, Wilkerson and
Aiken, 2003). Two texts that share k + w - 1 consecutive words select the same k-gram within that passage, so
joining on fingerprints finds every such passage. Each candidate match is then extended in both directions by
comparing the actual words, so hash collisions cannot cause false positives.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import bind
from convlab.llm import corpus
from convlab.llm.corpus import join_on_key, index_range
from convlab.operators.joins import lookup_join, salted_join
from convlab.workspace import scratch, store

# Matches ASCII characters other than digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches a word in text that has not been lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WINDOWS_PER_BLOCK = 6


def words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return F.array_remove(F.split(corpus.lower_ascii(text), _SEPARATOR_PATTERN), "")


@dataclass(frozen=True)
class Winnowing:
    """Selects k-grams of `gram` words so that every passage of `guarantee` words contains at least one."""

    guarantee: int
    gram: int

    @property
    def width(self) -> int:
        """The number of k-grams per window."""
        return self.guarantee - self.gram + 1

    def gram_hash(self, word_hashes: Sequence[Column]) -> Column:
        """Hash the first k-gram in a sequence of word hashes."""
        return F.xxhash64(*word_hashes[: self.gram])

    def selected(self, tokens: Column) -> Column:
        """Return the start positions of the selected k-grams, taking the leftmost minimum hash of each window."""

        def leftmost_argmin(hashes: Column, start: Column) -> Column:
            window = F.slice(hashes, start + 1, self.width)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        starts = index_range(F.size(tokens) - self.guarantee + 1)
        return bind(
            F.transform(
                index_range(F.size(tokens) - self.gram + 1),
                lambda position: self._hash(tokens, position),
            ),
            lambda hashes: F.array_distinct(
                F.transform(starts, lambda start: leftmost_argmin(hashes, start))
            ),
        )

    def selected_in_blocks(self, tokens: Column, block_starts: Column) -> Column:
        """Like `selected`, but restricted to the blocks of windows that begin at `block_starts`."""

        def select_in_block(start: Column) -> Column:
            passage = F.slice(
                tokens, start + 1, _WINDOWS_PER_BLOCK + self.guarantee - 1
            )
            return F.transform(
                bind(passage, self.selected), lambda position: position + start
            )

        return F.array_distinct(F.flatten(F.transform(block_starts, select_in_block)))

    def anchors(self, tokens: Column, positions: Column, context_size: int) -> Column:
        """Return each selected k-gram's `fingerprint`, `position`, and context words `before` (reversed) and `after`.

        The context covers up to `context_size` words in each direction, counting the k-gram itself.
        """

        def build_anchor(position: Column) -> Column:
            num_before = F.least(position, F.lit(context_size - self.gram))
            return F.struct(
                self._hash(tokens, position).alias("fingerprint"),
                position.alias("position"),
                F.reverse(F.slice(tokens, position - num_before + 1, num_before)).alias(
                    "before"
                ),
                F.slice(tokens, position + 1, context_size).alias("after"),
            )

        return F.transform(positions, build_anchor)

    def _hash(self, tokens: Column, position: Column) -> Column:
        return self.gram_hash(
            [F.xxhash64(tokens[position + i]) for i in range(self.gram)]
        )


def fingerprint_blocks(texts_df: DataFrame, schemes: Sequence[Winnowing]) -> DataFrame:
    """Return `key`, `block` and `fingerprint` for every k-gram that a scheme selects; `block` is a word offset.

    Spark interprets higher-order array functions element by element. To avoid that, each text is exploded into
    blocks of a few windows whose hashes and minima are plain columns, so codegen compiles the pass to one loop.
    """
    num_words = F.size("words")
    block_start = F.col("block")
    window_offsets = range(_WINDOWS_PER_BLOCK)
    words_per_block = (
        _WINDOWS_PER_BLOCK + max(scheme.guarantee for scheme in schemes) - 1
    )
    word_hashes = {
        f"word{i}": F.xxhash64(F.get("words", block_start + i))
        for i in range(words_per_block)
    }
    gram_hashes, minima, fingerprints = {}, {}, []
    for scheme in schemes:
        gram_cols = [
            f"gram{scheme.gram}_{i}"
            for i in range(_WINDOWS_PER_BLOCK + scheme.width - 1)
        ]
        gram_hashes |= {
            name: scheme.gram_hash(list(map(F.col, word_hashes))[i:])
            for i, name in enumerate(gram_cols)
        }
        for i in window_offsets:
            name, window_cols = (
                f"least{scheme.guarantee}_{i}",
                gram_cols[i : i + scheme.width],
            )
            minima[name] = (
                F.least(*window_cols) if scheme.width > 1 else F.col(*window_cols)
            )
            is_new = (
                F.col(name) != F.col(f"least{scheme.guarantee}_{i - 1}")
                if i
                else F.lit(True)
            )
            fingerprints.append(
                F.when(
                    is_new & (F.col("remaining") >= i + scheme.guarantee), F.col(name)
                )
            )
    block_starts = F.explode_outer(
        F.sequence(F.lit(0), num_words, F.lit(_WINDOWS_PER_BLOCK))
    )
    return (
        texts_df.select("key", words(F.col("text")).alias("words"))
        .withColumn("block", block_starts)
        .withColumns({"remaining": num_words - block_start, **word_hashes})
        .withColumns(gram_hashes)
        .withColumns(minima)
        .select(
            "key", "block", F.explode_outer(F.array(*fingerprints)).alias("fingerprint")
        )
        .filter(F.col("fingerprint").isNotNull())
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    gram_size: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched `spans` (0-based word offsets) and sorted `item_ids` for each input row.

    `benchmark_df` has `item_id` and `text`. A word is contaminated if it is part of a match with `window_size`
    consecutive words of an item, or with an entire shorter item. `gram_size` affects only performance.

    Null and empty texts have no words and never match. Items that share an ID count as one, and a null item ID
    is reported as the empty string. Duplicate rows and rows with a null or shared `doc_id` each get the result
    for their own text. An empty benchmark produces no matches; empty input gives an empty result.
    """
    word_counts_df = corpus.select_keyed_texts(docs_df).select(
        "key",
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return join_on_key(
        word_counts_df,
        _find_matches(docs_df, benchmark_df, window_size, gram_size),
        "left",
    ).select(
        "key.doc_id",
        "n_words",
        corpus.merge_spans(F.col("spans")).alias("spans"),
        F.sort_array(F.coalesce("item_ids", F.array().cast("array<string>"))).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    gram_size: int = 5,
) -> DataFrame:
    """Drop the rows of `docs_df` in which `find_contamination` finds a match, preserving all columns."""
    contaminated_df = _find_matches(
        docs_df, benchmark_df, window_size, gram_size
    ).select("key")
    return join_on_key(
        corpus.select_keyed_rows(docs_df), contaminated_df, "left_anti"
    ).select("row.*")


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return `spans` (possibly overlapping) and `item_ids` for each `key` with a benchmark match."""
    if min(window_size, gram_size) < 1:
        raise ValueError("window and gram must be positive")
    texts_df = corpus.select_keyed_texts(docs_df)
    with scratch(docs_df.sparkSession) as materialize:
        schemes, item_anchors_df = _index_benchmark(
            benchmark_df, window_size, gram_size
        )
        item_anchors_df = materialize(item_anchors_df)

        def build_anchors(tokens: Column) -> Column:
            return F.concat(
                *(
                    s.anchors(
                        tokens,
                        s.selected_in_blocks(tokens, F.col("blocks")),
                        window_size,
                    )
                    for s in schemes
                )
            )

        # Prefilter all documents by hash, and compare words only around matching fingerprints.
        item_fingerprints_df = item_anchors_df.select("fingerprint")
        matched_blocks_df = lookup_join(
            fingerprint_blocks(texts_df, schemes),
            item_fingerprints_df,
            ["fingerprint"],
            "left_semi",
        )
        candidates_df = matched_blocks_df.groupBy("key").agg(
            F.collect_set("block").alias("blocks")
        )
        doc_anchors_df = materialize(
            join_on_key(texts_df, candidates_df).select(
                "key", F.inline_outer(bind(words(F.col("text")), build_anchors))
            )
        )
        return store(_extend_matches(doc_anchors_df, item_anchors_df))


def _index_benchmark(
    benchmark_df: DataFrame, window_size: int, gram_size: int
) -> tuple[Sequence[Winnowing], DataFrame]:
    """Return the benchmark's winnowing schemes and anchors. Short items share a scheme per power-of-two length bucket."""
    min_match_length = F.least(F.size("words"), F.lit(window_size))
    power_of_two = F.call_function(
        "shiftleft", F.lit(1), F.length(F.bin(min_match_length)) - 1
    )
    items_df = (
        benchmark_df.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
            words(corpus.text_or_empty()).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumns(
            {
                "needed": min_match_length,
                "guarantee": F.when(
                    min_match_length == window_size, window_size
                ).otherwise(power_of_two),
            }
        )
    )
    guarantees = sorted(items_df.agg(F.collect_set("guarantee")).first()[0]) or [
        window_size
    ]
    schemes = [
        Winnowing(guarantee, min(gram_size, guarantee)) for guarantee in guarantees
    ]
    tokens = F.col("words")
    guarantee = F.col("guarantee")
    item_anchors = F.coalesce(
        *(
            F.when(
                guarantee == s.guarantee,
                s.anchors(tokens, s.selected(tokens), window_size),
            )
            for s in schemes
        )
    )
    anchors_df = (
        items_df.select("item_id", "needed", F.inline_outer(item_anchors))
        .drop("position")
        .distinct()
    )
    return schemes, anchors_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )


def _extend_matches(doc_anchors_df: DataFrame, item_anchors_df: DataFrame) -> DataFrame:
    """Extend fingerprint matches and collect, per `key`, the `spans` that meet the minimum length and their `item_ids`."""
    start = F.col("position") - _common_prefix_length(
        F.col("before"), F.col("item_before")
    )
    end = F.col("position") + _common_prefix_length(F.col("after"), F.col("item_after"))
    return (
        salted_join(doc_anchors_df, item_anchors_df, ["fingerprint"])
        .filter(end - start >= F.col("needed"))
        .groupBy("key")
        .agg(
            F.collect_set(corpus.span(start, end)).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1
