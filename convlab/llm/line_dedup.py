"""Removing lines that repeat an earlier line up to a share of edits, in built-in functions only.

Short lines are allowed a fixed number of edits and are joined here. Those whose length allows more are joined in
`long_lines`.

The join is Pass-Join (Li, Deng, Wang and Feng, 2011). Of t + 1 disjoint segments of a line, t edits leave one
whole, and close to its old place. So every line is indexed under its segments and probes with its few
substrings that could be a segment of a line of about its length. Candidates are verified by a banded
bit-parallel edit distance.

A line goes as soon as one earlier line is close to it, so the links inside a family of variants are never
listed: each line first tries the most copied line under each segment, and only those still in doubt try the rest.

Lines made from one template crowd under its segments without being close. Such a crowd is split by the lines'
traces, which tell them apart wherever they differ, and is tried in growing shares, so that a line with many close
ones leaves early. Every entry is tried in the end; neither device changes the result.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import bind
from convlab.llm import corpus, long_lines
from convlab.llm.corpus import join_on_key, index_range
from convlab.llm.edit_distance import (
    MAX_EDITS,
    bounded_distance,
    split_characters,
    code_point_count,
    slice_code_points,
    code_points,
)
from convlab.operators.joins import lookup_join, salted_join
from convlab.workspace import (
    Materializer,
    union_in_single_scan,
    fixed_plans,
    scratch,
    store,
)

_BLANK = " \t\x0b\x0c\r"
_DIGEST = ["high", "low"]
_WIDTH_PRECISION_BITS = 3
_LINES_PER_TASK = 2**18
# A segment with more entries than this is crowded, and its first share has about as many.
_CROWD = 1024
_SHARE_GROWTH = 16


@dataclass(frozen=True)
class SegmentScheme:
    """How a line is cut into `max_edits` + 1 segments of equal width, half of them counted from its end."""

    max_edits: int
    min_length: int

    @property
    def count(self) -> int:
        return self.max_edits + 1

    def probes(self, line: Column) -> Column:
        """Hashes of the substrings that may be a segment of a close line. The line's own segments come first.

        A line under `min_length` has none.
        """

        def if_long(codes: Column) -> Column:
            return bind(
                code_point_count(codes),
                lambda length: F.when(
                    length >= self.min_length, self._probes(codes, length)
                ),
            )

        return bind(code_points(line), if_long)

    def own(self, probes: Column) -> Column:
        return F.slice(probes, 1, self.count)

    def traces(self, line: Column) -> Column:
        """For every two classes of characters, a hash of what is left of the line in each. Close lines share one.

        An edit touches at most two of the 2 `max_edits` + 2 classes, so two stay untouched.
        """
        classes = 2 * self.max_edits + 2

        def per_class(letters: Column) -> Column:
            def left_in(no: Column) -> Column:
                return F.xxhash64(
                    no, F.filter(letters, lambda letter: letter % classes == no)
                )

            return F.transform(index_range(F.lit(classes)), left_in)

        def paired(hashes: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(hashes[a], hashes[b])
                    for a, b in combinations(range(classes), 2)
                )
            )

        return bind(
            bind(
                F.transform(split_characters(line), lambda letter: F.ascii(letter)),
                per_class,
            ),
            paired,
        )

    @cached_property
    def distance(self) -> Column:
        """The edits between `line` and `other_line`, or null if they are not close."""
        return bounded_distance(F.col("line"), F.col("other_line"), self.max_edits)

    def _probes(self, codes: Column, length: Column) -> Column:
        widths = F.array_distinct(
            F.array(
                *(self._width(length + d) for d in (0, -self.max_edits, self.max_edits))
            )
        )
        # Some whole segment has at most one edit per segment between it and its own end of the line.
        places = [
            (no, shift)
            for no in range(self.count)
            for shift in range(-self._depth(no), self._depth(no) + 1)
        ]

        def substrings(width: Column) -> Column:
            def start(no: int) -> Column:
                return (
                    width * no
                    if no == self._depth(no)
                    else length - width * (self.count - no)
                )

            unshifted_first = sorted(places, key=lambda place: place[1] != 0)
            return F.array(
                *(
                    F.xxhash64(
                        F.lit(no), slice_code_points(codes, start(no) + s, width)
                    )
                    for no, s in unshifted_first
                )
            )

        return F.flatten(F.transform(widths, substrings))

    def _depth(self, no: int) -> int:
        return min(no, self.max_edits - no)

    def _width(self, length: Column) -> Column:
        """Rounded down to a few significant bits, so that lines of close lengths mostly share one index."""
        exact = F.floor(length / self.count)
        step = F.pow(
            2, F.greatest(F.length(F.bin(exact)) - _WIDTH_PRECISION_BITS, F.lit(0))
        ).cast("int")
        return (exact - exact % step).cast("int")


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 24, chars_per_edit: int = 20
) -> DataFrame:
    """One row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_exact` and `n_near` lines removed.

    Lines end at a line feed and are ordered by `doc_id` and position. A line is removed if an earlier line,
    removed or not, is equal to it, or if both have `min_length` characters and are few insertions, deletions
    or replacements apart: one for every `chars_per_edit` characters of the shorter, or `max_edits` if that is
    more. Blank lines always stay. Equality goes by a 128-bit hash.

    A null text stays null; like an empty one it has one blank line. A null id comes first, and a tie on the id
    is broken by a hash of the text. Rows equal in id and text are one document, and each gets its result. An
    empty table gives an empty result.
    """
    removals = _find_lines_to_remove(docs, max_edits, min_length, chars_per_edit)
    marked = join_on_key(
        corpus.select_keyed_rows(docs.select("doc_id", "text")), removals, "left"
    )
    text = F.col("row.text").cast("string")
    line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return marked.select(
        "key.doc_id",
        _remove_lines(text, F.col("removed")).alias("text"),
        (F.coalesce(line_feeds, F.lit(0)) + 1).cast("bigint").alias("n_lines"),
        F.coalesce("n_exact", F.lit(0)).alias("n_exact"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 24, chars_per_edit: int = 20
) -> DataFrame:
    """`docs` with the `text` that `deduplicate_lines` leaves, less the rows that lose all but blank lines."""
    marked = join_on_key(
        corpus.select_keyed_rows(docs),
        _find_lines_to_remove(docs, max_edits, min_length, chars_per_edit),
        "left",
    )

    def survivor(text: Column) -> Column:
        stays = F.col("removed").isNull() | (F.btrim(text, F.lit(_BLANK + "\n")) != "")
        return F.when(stays, F.array(F.col("row").withField("text", text)))

    return marked.select(
        F.inline(
            bind(
                _remove_lines(F.col("row.text").cast("string"), F.col("removed")),
                survivor,
            )
        )
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def others(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), removed), lambda no: lines[no]
        )

    return F.when(removed.isNull(), text).otherwise(
        F.array_join(bind(F.split(text, "\n"), others), "\n")
    )


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_length: int, chars_per_edit: int
) -> DataFrame:
    """For each `key` that loses lines: their numbers as `removed`, `n_exact` and `n_near`."""
    if not 0 <= max_edits <= MAX_EDITS or min_length <= 2 * max_edits:
        raise ValueError(
            f"max_edits must be 0 to {MAX_EDITS}, and min_length more than twice that"
        )
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    segments = SegmentScheme(max_edits, min_length)
    texts = corpus.select_keyed_texts(docs)
    line = F.col("line")
    lines = (
        texts.select(
            "key", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(F.ltrim(line, F.lit(_BLANK)) != "")
        .select(F.struct("key", "line_no").alias("place"), line)
    )
    # From this length on, a line is allowed more than `max_edits`. The first few such lengths are in both joins.
    long_length = max((max_edits + 1) * chars_per_edit, min_length)
    with scratch(docs.sparkSession) as keep:
        long_and_near = long_lines.find_near_duplicate_lines(
            lines, chars_per_edit, long_length, keep
        )
        digest = (F.xxhash64(F.lit(half), line).alias(half) for half in _DIGEST)
        if_short = F.when(
            F.length(line).between(min_length, long_length + max_edits - 1), line
        )
        occurrences = keep(lines.select("place", *digest, if_short.alias("line")))
        with fixed_plans(docs.sparkSession, occurrences.count() / _LINES_PER_TASK):
            distinct = keep(
                occurrences.groupBy(*_DIGEST, "line")
                .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
                .filter(line.isNotNull() | (F.col("copies") > 1))
                .withColumns(
                    {
                        "line_id": F.monotonically_increasing_id(),
                        "probes": segments.probes(line),
                    }
                )
            )
            suspects = keep(
                _with_signatures(
                    _find_candidate_lines(
                        distinct.drop(*_DIGEST).filter(line.isNotNull()), segments
                    )
                )
            )
            near = long_and_near.union(
                _find_near_duplicate_lines(suspects, segments, keep).select("first")
            )
            copied = distinct.filter(F.col("copies") > 1).select(*_DIGEST, "first")
            return store(
                salted_join(
                    occurrences.drop("line"), copied, _DIGEST, strategy="shuffle_hash"
                )
                .filter(F.col("place") != F.col("first"))
                .select("place", F.lit(True).alias("is_copy"))
                .union(near.withColumn("is_copy", F.lit(False)))
                .groupBy("place.key")
                .agg(
                    F.collect_set("place.line_no").alias("removed"),
                    F.size(
                        F.collect_set(F.when(F.col("is_copy"), F.col("place.line_no")))
                    )
                    .cast("bigint")
                    .alias("n_exact"),
                )
                .withColumn("n_near", F.size("removed") - F.col("n_exact"))
            )


def _find_candidate_lines(lines: DataFrame, segments: SegmentScheme) -> DataFrame:
    """Those of the distinct lines that find, or are found by, another.

    Most lines leave here, after only pairs of numbers have been shuffled for their probes.
    """
    line = F.col("line_id")
    index = (
        lines.select(line, F.explode(segments.own(F.col("probes"))).alias("segment"))
        .groupBy("segment")
        .agg(F.min(line).alias("owner"), (F.min(line) != F.max(line)).alias("shared"))
    )
    met = (
        salted_join(
            lines.select(line, F.explode("probes").alias("segment")),
            index,
            ["segment"],
            strategy="shuffle_hash",
        )
        .filter(F.col("shared") | (F.col("owner") != line))
        .select(F.explode(F.array(line, "owner")).alias("line_id"))
    )
    return lines.join(met.distinct().hint("shuffle_hash"), "line_id")


def _with_signatures(lines: DataFrame) -> DataFrame:
    """Add `length`, and `parity`: one bit flipped for each pair of neighbouring characters."""

    def parity(codes: Column) -> Column:
        def flip(bits: Column, no: Column) -> Column:
            pair = F.hash(slice_code_points(codes, no, F.lit(2)))
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), pair)
            )

        return F.aggregate(
            index_range(code_point_count(codes) - 1), F.lit(0).cast("bigint"), flip
        )

    return lines.withColumns(
        {"length": F.length("line"), "parity": bind(code_points(F.col("line")), parity)}
    )


def _find_near_duplicate_lines(
    suspects: DataFrame, segments: SegmentScheme, keep: Materializer
) -> DataFrame:
    """`line_id` and `first` of each suspect that an earlier one is close to."""
    index = suspects.select(
        "line",
        F.explode(segments.own(F.col("probes"))).alias("segment"),
        F.struct(
            (-F.col("copies")).alias("rarity"), "first", "line_id", "length", "parity"
        ).alias("other"),
    )
    crowds = index.groupBy("segment").agg(F.count("*").alias("crowd"))
    largest_crowd = crowds.agg(F.max("crowd")).first()[0]
    if not largest_crowd:
        return suspects.select("line_id", "first")

    def probes(lines: DataFrame) -> DataFrame:
        return lines.select(
            "line",
            "line_id",
            "first",
            "length",
            "parity",
            F.explode("probes").alias("segment"),
        )

    def split_crowds(rows: DataFrame) -> DataFrame:
        parts = F.transform(
            segments.traces(F.col("line")), lambda trace: F.xxhash64("segment", trace)
        )
        keys = F.when(F.col("crowd").isNull(), F.array("segment")).otherwise(parts)
        return rows.withColumn("segment", F.explode_outer(keys)).drop("line", "crowd")

    most_copied = index.groupBy("segment").agg(F.min("other").alias("other"))
    found = [
        _verify_candidates(
            probes(suspects).drop("line"), most_copied, suspects, segments, keep
        )
    ]

    def unsettled(lines: DataFrame) -> DataFrame:
        return keep(lines.join(found[-1].hint("shuffle_hash"), "line_id", "left_anti"))

    if largest_crowd <= _CROWD:
        rest = _verify_candidates(
            probes(unsettled(suspects)).drop("line"),
            index.drop("line"),
            suspects,
            segments,
            keep,
        )
        return union_in_single_scan([*found, rest])
    crowds = keep(crowds.filter(F.col("crowd") > _CROWD))
    entries = lookup_join(index, crowds, ["segment"])
    turn = F.nvl(F.pmod(F.xxhash64("other.first"), "crowd"), F.lit(0))
    in_doubt, tried, quota = suspects, 0, _CROWD
    while tried < largest_crowd:
        in_doubt = unsettled(in_doubt)
        asking = split_crowds(
            lookup_join(
                probes(in_doubt), crowds, ["segment"], "inner" if tried else "left"
            )
        )
        share = split_crowds(entries.filter(turn.between(tried, quota - 1)))
        found.append(_verify_candidates(asking, share, suspects, segments, keep))
        tried, quota = quota, quota * _SHARE_GROWTH
    return union_in_single_scan(found)


def _verify_candidates(
    probes: DataFrame,
    entries: DataFrame,
    suspects: DataFrame,
    segments: SegmentScheme,
    keep: Materializer,
) -> DataFrame:
    """`line_id` and `first` of the probes that find a close earlier line among the entries of their `segment`."""
    max_edits = segments.max_edits
    gap = F.abs(F.col("length") - F.col("other.length"))
    # A replacement changes at most four pairs of neighbours, and an insertion or deletion three.
    may_be_close = (
        (gap <= max_edits)
        & (
            F.bit_count(F.col("parity").bitwiseXOR(F.col("other.parity")))
            <= 4 * max_edits - gap
        )
        & (F.col("other.first") < F.col("first"))
    )
    pairs = salted_join(probes, entries, ["segment"]).filter(may_be_close)
    pairs = keep(
        pairs.select("line_id", F.col("other.line_id").alias("other_id")).distinct()
    )
    others = suspects.select(
        F.col("line_id").alias("other_id"), F.col("line").alias("other_line")
    )
    both = salted_join(pairs, others, ["other_id"]).join(
        suspects.select("line_id", "first", "line").hint("merge"), "line_id"
    )
    edits = both.select("line_id", "first", segments.distance.alias("edits"))
    nearest = edits.groupBy("line_id", "first").agg(F.min("edits").alias("edits"))
    return keep(nearest.filter(F.col("edits").isNotNull()).drop("edits"))
