"""An exact edit join for lines that may differ by one edit in every so many characters, in built-in functions.

A line that allows t edits is cut into t + 1 segments, of which a close line holds one whole. Trying every shift of
every segment would take about t² probes. Instead a line probes with a gram at every `stride`-th place, and each
segment is indexed under its first `stride` grams: wherever the whole segment lies, one of them meets a probe.

Each line first tries the most copied lines that begin or end like it, which settles families of variants without
listing their links. The grams of the lines still in doubt then meet those of all lines, one range of lengths after the
other. That only sifts out the few grams that find or are found by another line; it pairs none.

Lines that crowd under one of those grams, at about the same length and place, are a family. A gram that several of
them hold is indexed once, for the family, and a line that finds it is compared with the members inside a task. So
neither the pairs in a family nor their texts are ever shuffled, though the comparisons still grow with the square of
a family that is not close.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.llm.edit_distance import (
    char_class_counts,
    is_within,
    last_bytes,
    edit_distance_lower_bound,
)
from convlab.operators.joins import lookup_join, salted_join, shuffle_partitions
from convlab.workspace import Materializer, union_in_single_scan, fixed_plans

_END_GRAMS = 2
# Shuffled grams take several times the room of their text, so only one range of lengths is on disk at a time.
_RANGES = 10
_MIN_RANGE_CHARACTERS = 2**24
# Listed pairs are verified in turns, each of which fetches about this share of the characters of all lines.
_SHARE_PER_TURN = 0.25
# A task holds the entries of this many characters in a hash table.
_CHARACTERS_PER_TASK = 2**21
# The other shuffles hold a few rows per line, or only what the sifting has left.
_CHARACTERS_PER_PARTITION = 2**25
# Grams that a sample of lines holds this often would overfill that table. They go on unsifted, with the same result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ENTRIES = 2_000
_MAX_HOT_GRAMS = 10_000
# From this length on, a line's repeats of one gram are merged before the sifting, and otherwise after it.
_MERGED_LENGTH = 2048
_LEAST_HASHES = 6
_MIN_FAMILY = 8
_MIN_LINES_PER_TILE = 64
_MAX_TILES_PER_CORE = 16
_TILE_TASKS_PER_CORE = 8


@dataclass(frozen=True)
class Grams:
    """The grams by which lines of at least `min_length` characters find each other."""

    chars_per_edit: int
    min_length: int

    @property
    def narrowest_segment(self) -> int:
        edits = self.min_length // self.chars_per_edit
        return edits * self.chars_per_edit // (edits + 1)

    @property
    def stride(self) -> int:
        """Balances probes against entries, which cost about half as much again."""
        return max(1, math.isqrt(self.narrowest_segment * 2 // 3))

    @property
    def width(self) -> int:
        return self.narrowest_segment - self.stride + 1

    def edits(self, length: Column) -> Column:
        return _int_divide(length, self.chars_per_edit)

    def for_range(self, shortest: int) -> "Grams":
        """The widest grams by which lines from that length on find all close ones."""
        return Grams(
            self.chars_per_edit,
            max(self.min_length, shortest - shortest // self.chars_per_edit),
        )

    def length_class(self) -> Column:
        return F.floor(F.log(1 + 2 / self.chars_per_edit, "length"))

    def spot(self) -> Column:
        """Names a gram together with about the length of its line and about its place there."""
        return F.xxhash64(
            "gram",
            self.length_class(),
            F.floor(F.col("start") / F.col("length") * self.chars_per_edit),
        )

    def probes(self, lines: DataFrame) -> DataFrame:
        count = _int_divide(F.col("length") - self.width, self.stride) + 1
        return self._hashed(lines, count, F.col("no") * self.stride)

    def entries(self, lines: DataFrame) -> DataFrame:
        length, no = F.col("length"), F.col("no")
        count = (self.edits(length) + 1) * self.stride
        start = _int_divide(no, self.stride) * F.col("spacing") + no % self.stride
        return self._hashed(
            lines.withColumn("spacing", self._spacing(length)), count, start
        )

    def in_reach(self, other_length: Column, other_start: Column) -> Column:
        """Whether a probe and an entry lie as they would in close lines. A null start may be anywhere.

        Some whole segment has exactly as many edits as segments before it, which leaves the rest for after it.
        """
        gap = F.col("length") - other_length
        shift = F.col("start") - other_start
        edits = self.edits(F.least("length", other_length))
        before = _int_divide(other_start, self._spacing(other_length))
        aligned = (F.abs(shift) <= before) & (F.abs(gap - shift) <= edits - before)
        return (F.abs(gap) <= edits) & F.coalesce(aligned, F.lit(True))

    def near_bounds(self, length: Column, start: Column) -> Column:
        """Whether a gram may be in reach of any of those that `_bounds` describes."""
        shortest, longest, earliest, latest = map(
            F.col, ("shortest", "longest", "earliest", "latest")
        )
        edits = self.edits(length)
        nearby = F.coalesce(
            start.between(earliest - edits, latest + edits), F.lit(True)
        )
        return length.between(shortest - edits, longest + edits) & nearby

    def in_reach_of_any(self) -> Column:
        """`near_bounds` for a probe, and `in_reach` where the bounds leave just one length and start."""
        is_wide = (F.col("shortest") < F.col("longest")) | (
            F.col("earliest") < F.col("latest")
        )
        exactly = is_wide | self.in_reach(F.col("shortest"), F.col("earliest"))
        return self.near_bounds(F.col("length"), F.col("start")) & exactly

    @cached_property
    def allowed(self) -> Column:
        """By how many edits `line` and `other_line` may differ."""
        return self.edits(F.least("length", "other_length"))

    @cached_property
    def may_repeat(self) -> Column:
        """Whether `other_line` is earlier than `line` and of about its length."""
        return (F.abs(F.col("length") - F.col("other_length")) <= self.allowed) & (
            F.col("other_place") < F.col("place")
        )

    @cached_property
    def is_repeat(self) -> Column:
        """Whether `other_line` is earlier than `line` and close to it."""
        return F.when(
            self.may_repeat, is_within(F.col("line"), F.col("other_line"), self.allowed)
        )

    def _spacing(self, length: Column) -> Column:
        return _int_divide(length, self.edits(length) + 1)

    def _hashed(self, lines: DataFrame, count: Column, start: Column) -> DataFrame:
        """`gram`, `line_id`, `length` and `start` for each `no` below `count`. Unlike a lambda, this is compiled."""
        gram = F.xxhash64(F.col("codes").substr(start + 1, F.lit(self.width)))
        return (
            lines.withColumn("codes", last_bytes(F.col("line")))
            .withColumn("no", F.explode(F.sequence(F.lit(0), count - 1)))
            .select(gram.alias("gram"), "line_id", "length", start.alias("start"))
        )


def find_near_duplicate_lines(
    occurrences: DataFrame, chars_per_edit: int, min_length: int, keep: Materializer
) -> DataFrame:
    """The first `place` of each `line` that is close to one with an earlier place.

    Two lines are close if both have `min_length` characters, which must be `chars_per_edit` or more, and are at
    most one edit apart for every `chars_per_edit` characters of the shorter.
    """
    lines = keep(
        occurrences.withColumn("length", F.length("line"))
        .filter(F.col("length") >= min_length)
        .groupBy("length", "line")
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"))
        # In this order, a scan for one range of lengths skips the parts of a file that hold only others.
        .sortWithinPartitions("length")
        .withColumn("line_id", F.monotonically_increasing_id())
    )
    ranges, characters = _compute_length_ranges(lines)
    if not ranges:
        return lines.select("place")
    grams = Grams(chars_per_edit, min_length)
    per_turn = max(_MIN_RANGE_CHARACTERS, characters * _SHARE_PER_TURN)
    with fixed_plans(lines.sparkSession, characters / _CHARACTERS_PER_PARTITION):
        found = _verify_pairs(
            keep(_find_likely_pairs(lines, grams, keep)), lines, grams, per_turn, keep
        )
        in_doubt = _filter_by_line_ids(lines, found, keep, listed=False)
        probes, entries = _build_probes_and_entries(
            in_doubt, lines, ranges, grams, keep
        )
        families = keep(_cluster_lines(entries, grams, keep))
        index = _merge_entries_by_cluster(
            _explode_grams(
                entries.join(families.hint("shuffle_hash"), "line_id", "left")
            )
        )
        pairs = salted_join(_explode_grams(probes), index, ["gram"])
        pairs = pairs.filter(
            (F.col("line_id") != F.col("other_id")) & grams.in_reach_of_any()
        )
        pairs = keep(pairs.select("line_id", "length", "other_id").distinct())
        asked = pairs.filter(F.col("other_id") < 0).select(
            "line_id", F.col("other_id").alias("family")
        )
        listed = _verify_pairs(
            pairs.filter(F.col("other_id") >= 0), lines, grams, per_turn, keep
        )
        return (
            found.union(listed)
            .union(_verify_cluster_candidates(asked, lines, families, grams, keep))
            .select("place")
        )


def _int_divide(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor)).cast("int")


def _filter_by_line_ids(
    lines: DataFrame, ids: DataFrame, keep: Materializer, listed: bool = True
) -> DataFrame:
    """The lines whose `line_id` is among `ids`, or else all the others.

    Line ids come in long runs, so they are looked up in bitmaps. Those take a bit per line, where a broadcast hash
    table of the ids would take the driver some fifty bytes for each.
    """
    bucket = F.bitmap_bucket_number("line_id").alias("bucket")
    bit = F.bitmap_bit_position("line_id")
    by_bucket = (
        ids.select(bucket, "line_id").distinct().repartition("bucket").groupBy("bucket")
    )
    marked = lookup_join(
        lines.select("*", bucket),
        keep(by_bucket.agg(F.bitmap_construct_agg(bit).alias("bits"))),
        ["bucket"],
    )
    byte = F.conv(
        F.hex(F.col("bits").substr(_int_divide(bit, 8) + 1, F.lit(1))), 16, 10
    ).cast("int")
    return marked.filter(
        F.bit_get(F.coalesce(byte, F.lit(0)), (bit % 8).cast("int")) == int(listed)
    ).select(lines.columns)


def _compute_length_ranges(lines: DataFrame) -> tuple[list[tuple[int, int, int]], int]:
    """The shortest length, the longest and the characters of about equally full ranges, and all their characters."""
    classes = lines.groupBy(F.floor(F.log(1.02, "length"))).agg(
        F.min("length"), F.max("length"), F.sum("length")
    )
    classes = sorted(classes.collect())
    share = max(
        _MIN_RANGE_CHARACTERS, sum(characters for *_, characters in classes) / _RANGES
    )
    ranges, passed = {}, 0
    for _, shortest, longest, characters in classes:
        shortest, _, held = ranges.get(passed // share, (shortest, longest, 0))
        ranges[passed // share] = shortest, longest, held + characters
        passed += characters
    return list(ranges.values()), passed


def _find_likely_pairs(lines: DataFrame, grams: Grams, keep: Materializer) -> DataFrame:
    """Each line with the most copied ones of about its length that share a gram near one of its ends, if earlier."""
    length = F.col("length")
    width = grams.narrowest_segment
    starts = [
        start
        for no in range(_END_GRAMS)
        for start in (F.lit(no * width), length - (no + 1) * width)
    ]
    hashes = (
        F.xxhash64(grams.length_class(), F.col("line").substr(start + 1, F.lit(width)))
        for start in starts
    )
    ends = keep(lines.withColumn("gram", F.array(*hashes)).drop("line")).withColumn(
        "gram", F.explode("gram")
    )
    best = F.min(F.struct((-F.col("copies")).alias("rarity"), "place", "line_id"))
    shared = (
        ends.groupBy("gram")
        .agg(best.alias("other"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    pairs = salted_join(ends, shared, ["gram"], strategy="shuffle_hash").filter(
        F.col("other.place") < F.col("place")
    )
    return pairs.select(
        "line_id", "length", F.col("other.line_id").alias("other_id")
    ).distinct()


def _build_probes_and_entries(
    asking: DataFrame,
    lines: DataFrame,
    ranges: Sequence[tuple[int, int, int]],
    grams: Grams,
    keep: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """The probes of `asking` and the entries of `lines` that may meet, as `line_id`, `length` and a list of `grams`."""
    length = F.col("length")

    def merged(rows: DataFrame, longest: int) -> DataFrame:
        is_long = length >= _MERGED_LENGTH
        return (
            rows.filter(~is_long).union(_merge_repeated_grams(rows.filter(is_long)))
            if longest >= _MERGED_LENGTH
            else rows
        )

    def entries_for(source: DataFrame, shortest: int, longest: int) -> DataFrame:
        local = grams.for_range(shortest)
        nearby = source.filter(
            length.between(local.min_length, longest + longest // grams.chars_per_edit)
        )
        return merged(local.entries(nearby), longest)

    sample = keep(lines.sample(_SAMPLE_FRACTION, seed=0).hint("rebalance"))
    cut_alike = [
        list(run)
        for _, run in groupby(
            ranges, lambda bounds: grams.for_range(bounds[0]).narrowest_segment
        )
    ]
    hot = _find_hot_grams(
        entries_for(sample, run[0][0], run[-1][1]) for run in cut_alike
    )

    def met(shortest: int, longest: int, characters: int) -> DataFrame:
        probes = merged(
            grams.for_range(shortest).probes(
                asking.filter(length.between(shortest, longest))
            ),
            longest,
        )
        entries = entries_for(lines, shortest, longest)
        tasks = max(
            shuffle_partitions(lines), math.ceil(characters / _CHARACTERS_PER_TASK)
        )
        sifted = _merge_repeated_grams(
            _prune_grams(probes, entries, hot, grams, tasks).repartition("line_id")
        )
        return keep(
            sifted.groupBy("asks", "line_id", "length").agg(
                F.collect_list(F.struct("gram", "start")).alias("grams")
            )
        )

    both = union_in_single_scan([met(*bounds) for bounds in ranges])
    return both.filter("asks").drop("asks"), both.filter(~F.col("asks")).drop("asks")


def _find_hot_grams(samples: Iterable[DataFrame]) -> list[int]:
    counts = (
        reduce(DataFrame.union, samples)
        .groupBy("gram")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_ENTRIES)
    )
    return [row.gram for row in counts.orderBy(F.desc("count")).take(_MAX_HOT_GRAMS)]


def _merge_repeated_grams(rows: DataFrame) -> DataFrame:
    """A line lists a repeated gram once and without a `start`, so that it may match at any place."""
    return rows.groupBy(rows.drop("start").columns).agg(
        F.when(F.count("*") == 1, F.min("start")).alias("start")
    )


def _prune_grams(
    probes: DataFrame, entries: DataFrame, hot: Sequence[int], grams: Grams, tasks: int
) -> DataFrame:
    """The probes, for which `asks` is true, and the entries that are `hot` or in reach of another line's."""

    def together(asking: DataFrame, offered: DataFrame) -> DataFrame:
        return asking.withColumn("asks", F.lit(True)).union(
            offered.withColumn("asks", F.lit(False))
        )

    if hot:
        is_hot = F.expr("gram IN ({})".format(", ".join(f"{gram}L" for gram in hot)))
        rest = _prune_grams(
            probes.filter(~is_hot), entries.filter(~is_hot), [], grams, tasks
        )
        return rest.union(together(probes.filter(is_hot), entries.filter(is_hot)))
    others = entries.toDF(
        "other_gram", "other_id", "other_length", "other_start"
    ).repartition(tasks, "other_gram")
    other_id, other_length, other_start = map(F.col, others.columns[1:])
    # Both joins read one shuffle of the entries, as long as neither implies a null filter that the other lacks.
    meet = (
        (F.col("gram") == F.col("other_gram"))
        & ~other_id.eqNullSafe(F.col("line_id"))
        & grams.in_reach(other_length, other_start)
    )
    # Likewise, the shuffle of the probes that are left lets their two uses share the large join.
    asking = probes.join(others.hint("shuffle_hash"), meet, "left_semi").repartition(
        "line_id"
    )
    asked = (
        asking.groupBy(F.col("gram").alias("other_gram"))
        .agg(*_gram_bounds())
        .hint("shuffle_hash")
    )
    wanted = grams.near_bounds(other_length, other_start) & ~other_id.eqNullSafe(
        F.col("only_line")
    )
    return together(
        asking, others.join(asked, "other_gram").filter(wanted).select(others.columns)
    )


def _gram_bounds() -> list[Column]:
    """Of a group of grams: the range of their lengths and starts, and their `only_line` unless they have several."""
    return [
        F.when(F.min("line_id") == F.max("line_id"), F.min("line_id")).alias(
            "only_line"
        ),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.min(F.coalesce("start", F.lit(0))).alias("earliest"),
        F.max(F.coalesce("start", "length")).alias("latest"),
    ]


def _explode_grams(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.inline("grams")).drop("grams")


def _cluster_lines(entries: DataFrame, grams: Grams, keep: Materializer) -> DataFrame:
    """`line_id` and `family` of the lines in a crowded spot. Its number is negative, unlike that of any line.

    A line's first gram and those with the least hashes stand for it, and the most crowded of their spots is its
    home. Its family is the most crowded home of any line that shares such a gram, which leads a variant that lacks
    the commonest gram back to the others. Families decide where lines are compared, never the result.
    """
    first = F.array_min(
        F.transform("grams", lambda gram: F.struct(gram["start"], gram.alias("gram")))
    )["gram"]
    standing = F.array_union(
        F.array(first), F.slice(F.sort_array("grams"), 1, _LEAST_HASHES)
    )
    held = _explode_grams(entries.withColumn("grams", standing)).select(
        "line_id", "gram", grams.spot().alias("spot")
    )
    crowds = held.groupBy("spot").count().filter(F.col("count") >= _MIN_FAMILY)
    crowded = keep(
        salted_join(held, crowds, ["spot"], strategy="shuffle_hash")
        .groupBy("line_id")
        .agg(
            F.collect_set("gram").alias("gram"),
            F.max(F.struct("count", "spot")).alias("home"),
        )
    ).withColumn("gram", F.explode("gram"))
    homes = salted_join(
        crowded.drop("home"),
        crowded.groupBy("gram").agg(F.max("home").alias("home")),
        ["gram"],
    )
    return homes.groupBy("line_id").agg(
        F.max("home")["spot"].bitwiseOR(F.lit(-(2**63))).alias("family")
    )


def _merge_entries_by_cluster(entries: DataFrame) -> DataFrame:
    """The entries of a family or a line for one gram become one, with the bounds of their lengths and starts.

    `other_id` is their line if they have only one, and else the family.
    """
    merged = entries.groupBy(
        "gram", F.coalesce("family", "line_id").alias("other_id")
    ).agg(*_gram_bounds())
    return merged.withColumn("other_id", F.coalesce("only_line", "other_id")).drop(
        "only_line"
    )


def _rename_as_other(lines: DataFrame) -> DataFrame:
    return lines.withColumnsRenamed(
        {
            "line_id": "other_id",
            "place": "other_place",
            "length": "other_length",
            "line": "other_line",
        }
    )


def _verify_pairs(
    pairs: DataFrame,
    lines: DataFrame,
    grams: Grams,
    per_turn: float,
    keep: Materializer,
) -> DataFrame:
    """`line_id` and `place` of the lines for which some `other_id` is an earlier and close line."""
    turns = math.ceil((pairs.agg(F.sum("length")).first()[0] or 0) / per_turn)
    if not turns:
        return lines.select("line_id", "place").limit(0)

    def verify(turn: int) -> DataFrame:
        due = pairs.filter(F.pmod(F.xxhash64("line_id"), F.lit(turns)) == turn).select(
            "line_id", "other_id"
        )
        paired = due.select(F.explode(F.array("line_id", "other_id")).alias("line_id"))
        texts = _filter_by_line_ids(lines, paired, keep).drop("copies")
        offered = salted_join(
            due, _rename_as_other(texts), ["other_id"]
        ).withColumnRenamed("line_id", "asker")
        repeats = texts.join(
            offered.hint("merge"),
            (F.col("line_id") == F.col("asker")) & grams.is_repeat,
            "left_semi",
        )
        return keep(repeats.select("line_id", "place"))

    return union_in_single_scan([verify(turn) for turn in range(turns)])


def _verify_cluster_candidates(
    asked: DataFrame,
    lines: DataFrame,
    families: DataFrame,
    grams: Grams,
    keep: Materializer,
) -> DataFrame:
    """`line_id` and `place` of the lines for which a `family` that they asked for has an earlier and close member.

    The comparisons of a family are cut into a square of tiles, and a text goes to one row or column of it. The
    number of cores bounds the side of the square, and so the copies of a text. Each line's characters are counted
    once, and a pair whose counts are too far apart is spared its edit distance.
    """
    if asked.isEmpty():
        return lines.select("line_id", "place").limit(0)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    widest = math.isqrt(_MAX_TILES_PER_CORE * cores)
    tasks = max(shuffle_partitions(lines), _TILE_TASKS_PER_CORE * cores)
    side = F.least(F.ceil(F.count("*") / _MIN_LINES_PER_TILE), F.lit(widest)).alias(
        "side"
    )
    roles = asked.withColumn("asks", F.lit(True)).unionByName(
        families.withColumn("asks", F.lit(False))
    )
    wanted = (
        salted_join(
            roles,
            roles.groupBy("family").agg(side),
            ["family"],
            strategy="shuffle_hash",
        )
        .groupBy("line_id")
        .agg(F.collect_list(F.struct("family", "asks", "side")).alias("roles"))
    )
    texts = _filter_by_line_ids(lines, roles, keep).join(
        wanted.hint("shuffle_hash"), "line_id"
    )
    texts = keep(texts.withColumn("counts", char_class_counts(F.col("line"))))

    def dealt(asks: bool, own: str, every: str, tile: str) -> DataFrame:
        return (
            texts.select("*", F.inline("roles"))
            .filter(F.col("asks") == asks)
            .withColumn(own, F.pmod(F.xxhash64("line_id"), "side"))
            .withColumn(every, F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
            .select(
                F.xxhash64("family", "row", "column").alias(tile),
                "line_id",
                "place",
                "length",
                "line",
                "counts",
            )
            .repartition(tasks, tile)
        )

    others = (
        _rename_as_other(dealt(False, "column", "row", "other_tile"))
        .withColumnRenamed("counts", "other_counts")
        .hint("merge")
    )
    in_one_tile = F.col("tile") == F.col("other_tile")
    counts_allow = grams.may_repeat & (
        edit_distance_lower_bound(F.col("counts"), F.col("other_counts"))
        <= grams.allowed
    )
    repeats = dealt(True, "row", "column", "tile").join(
        others, in_one_tile & F.when(counts_allow, grams.is_repeat), "left_semi"
    )
    return keep(repeats.select("line_id", "place"))
