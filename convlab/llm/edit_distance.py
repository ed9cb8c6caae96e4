"""Edit distance within a band, as a column expression: bit-parallel for small bounds, built-in for the others.

One 64-bit word holds a row of bits for each number of edits e, with a bit for each diagonal d of the band. After
i characters, bit (e, d) says that e edits turn the first i characters of one string into the first i + d of the
other. A character advances all rows and diagonals at once, by a few shifts (after Wu and Manber, 1992).
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from convlab.functions.arrays import bind
from convlab.llm.corpus import index_range

MAX_EDITS = 4

_CODE_POINT_BYTES = 4
_TRIMMED_BYTES = 256
_MIN_COMMON_AFFIX_LENGTH = 24
_PIECEWISE_BYTES = 1024
_LONG_BYTES = 4096
_PIECE_LENGTH = 48
_MAX_PIECE_LENGTH = 8 * _PIECE_LENGTH
_ANCHOR_LENGTH = 12
_CLASS_NAMES = "0123456789abcdef"


def code_points(line: Column) -> Column:
    """The line at a fixed width per character. In UTF-8 every substring would have to walk from the line's start."""
    return F.encode(line, "UTF-32")


def last_bytes(line: Column) -> Column:
    """The last UTF-8 byte of each character. Far cheaper than `code_points`, but different characters may agree."""
    utf8 = line.cast("binary")
    shortened = F.regexp_replace(
        F.decode(utf8, "ISO-8859-1"), r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", ""
    )
    return F.when(F.length(utf8) == F.length(line), utf8).otherwise(
        F.encode(shortened, "ISO-8859-1")
    )


def code_point_count(codes: Column) -> Column:
    return (F.length(codes) / _CODE_POINT_BYTES).cast("int")


def slice_code_points(codes: Column, start: Column, count: Column) -> Column:
    return codes.substr(start * _CODE_POINT_BYTES + 1, count * _CODE_POINT_BYTES)


def split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def char_class_counts(line: Column) -> Column:
    """How many of the line's characters fall into each of a few classes."""
    every_byte = bytes(range(256)).decode("latin-1")
    names = F.translate(
        F.decode(last_bytes(line), "ISO-8859-1"),
        every_byte,
        _CLASS_NAMES * (256 // len(_CLASS_NAMES)),
    )

    def counted(text: Column) -> Column:
        return F.array(
            *(
                F.octet_length(text) - F.octet_length(F.replace(text, F.lit(name)))
                for name in _CLASS_NAMES
            )
        )

    return bind(names, counted)


def edit_distance_lower_bound(left_counts: Column, right_counts: Column) -> Column:
    """A lower bound on the distance of two lines, from their `class_counts`.

    An edit takes at most one character from the classes that have too many, and gives at most one to the others.
    """

    def larger_side(surplus: Column) -> Column:
        taken = F.aggregate(
            surplus, F.lit(0), lambda total, count: total + F.greatest(count, F.lit(0))
        )
        given = F.aggregate(
            surplus, F.lit(0), lambda total, count: total - F.least(count, F.lit(0))
        )
        return F.greatest(taken, given)

    return bind(F.zip_with(left_counts, right_counts, lambda a, b: a - b), larger_side)


def bounded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """The Levenshtein distance in code points, or null if it is above `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band fits one word for 0 to {MAX_EDITS} edits")

    def in_band(a: Column, b: Column) -> Column:
        return bind(
            split_characters(a),
            lambda x: bind(
                split_characters(b), lambda y: _banded_edit_distance(x, y, max_edits)
            ),
        )

    # Common ends do not change the distance, and similar lines consist of little else.
    return _with_common_prefix_trimmed(
        left,
        right,
        lambda a, b: _with_common_prefix_trimmed(F.reverse(a), F.reverse(b), in_band),
    )


def is_within(left: Column, right: Column, max_edits: Column) -> Column:
    """Whether the Levenshtein distance in code points is at most `max_edits`, which may be of any size."""

    def in_band(a: Column, b: Column) -> Column:
        return F.call_function("levenshtein", a, b, max_edits) >= 0

    # The built-in walks to its band from the start of the text for every character. All but short texts therefore
    # lose their common ends first, and a long rest tries the narrow band, whose time is linear, and then its pieces.
    def widening(a: Column, b: Column) -> Column:
        few_edits = bind(
            split_characters(a),
            lambda x: bind(
                split_characters(b), lambda y: _banded_edit_distance(x, y, MAX_EDITS)
            ),
        )
        return F.coalesce(
            F.when(F.octet_length(a) >= _LONG_BYTES, few_edits <= max_edits),
            F.when(
                (F.octet_length(a) >= _PIECEWISE_BYTES)
                & is_within_distance_piecewise(a, b, max_edits),
                True,
            ),
            in_band(a, b),
        )

    trimmed = _with_common_prefix_trimmed(
        left,
        right,
        lambda a, b: _with_common_prefix_trimmed(F.reverse(a), F.reverse(b), widening),
    )
    first = left.substr(1, _MIN_COMMON_AFFIX_LENGTH)
    last = left.substr(-_MIN_COMMON_AFFIX_LENGTH, _MIN_COMMON_AFFIX_LENGTH)
    nothing_to_gain = (
        (F.octet_length(left) < _PIECEWISE_BYTES)
        & ~right.startswith(first)
        & ~right.endswith(last)
    )
    return F.when(
        (F.octet_length(left) < _TRIMMED_BYTES) | nothing_to_gain, in_band(left, right)
    ).otherwise(trimmed)


def is_within_distance_piecewise(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Whether the texts, cut into short pieces where they agree, need at most `max_edits` piece by piece.

    True proves that their distance is within the bound, at a fraction of the cost. False proves nothing.
    """

    def progress(left_done: Column, right_done: Column, edits: Column) -> Column:
        return F.struct(
            left_done.alias("left"), right_done.alias("right"), edits.alias("edits")
        )

    def piece_end(no: Column) -> Column:
        return (no + 1) * _PIECE_LENGTH

    def may_reach(done: Column, end: Column) -> Column:
        return (done["edits"] <= max_edits) & (end - done["left"] <= _MAX_PIECE_LENGTH)

    def advance(done: Column, end: Column) -> Column:
        def cut(width: Column) -> Column:
            pieces = F.array(
                left.substr(done["left"] + 1, end - done["left"]),
                right.substr(done["right"] + 1, width),
            )
            edits = bind(
                pieces,
                lambda both: F.when(both[0] == both[1], 0).otherwise(
                    F.levenshtein(both[0], both[1])
                ),
            )
            return F.when(
                width >= 0, progress(end, done["right"] + width, done["edits"] + edits)
            ).otherwise(done)

        ahead = right.substr(done["right"] + 1, end - done["left"] + 2 * _PIECE_LENGTH)
        anchor_at = F.position(left.substr(end + 1, F.lit(_ANCHOR_LENGTH)), ahead) - 1
        return F.when(may_reach(done, end), bind(anchor_at, cut)).otherwise(done)

    def with_the_rest(done: Column) -> Column:
        rests = F.substr(left, done["left"] + 1), F.substr(right, done["right"] + 1)
        return may_reach(done, F.length(left)) & (
            F.call_function("levenshtein", *rests, max_edits - done["edits"]) >= 0
        )

    # An anchor that the end of the text cuts short would match in the wrong place.
    ends = F.transform(
        index_range(
            F.floor((F.length(left) - _ANCHOR_LENGTH) / _PIECE_LENGTH).cast("int")
        ),
        piece_end,
    )
    return F.aggregate(
        ends, progress(F.lit(0), F.lit(0), F.lit(0)), advance, with_the_rest
    )


def _with_common_prefix_trimmed(
    left: Column, right: Column, body: Callable[[Column, Column], Column]
) -> Column:
    def trimmed(a: Column, b: Column) -> Column:
        def bisect(agreed: Column, level: Column) -> Column:
            step = F.call_function("shiftleft", F.lit(1), level)
            return F.when(
                a.substr(agreed + 1, step) == b.substr(agreed + 1, step), agreed + step
            ).otherwise(agreed)

        levels = F.reverse(index_range(F.length(F.bin(F.octet_length(a)))))
        return bind(
            F.aggregate(levels, F.lit(0), bisect),
            lambda n: body(F.substr(a, n + 1), F.substr(b, n + 1)),
        )

    return bind(left, lambda a: bind(right, lambda b: trimmed(a, b)))


def _banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    rows = range(max_edits + 1)
    diagonals = range(-max_edits, max_edits + 1)
    stride = (
        len(diagonals) + 1
    )  # The spare bit catches what is shifted out of the band.

    def bit(edits: int, diagonal: int) -> int:
        return 1 << edits * stride + diagonal + max_edits

    def with_insertions(state: Column) -> Column:
        return _bitwise_or_all(
            [state, *(F.shiftleft(state, count * (stride + 1)) for count in rows[1:])]
        )

    def advance(state: Column, no: Column) -> Column:
        equal = _bitwise_or_all(
            F.when(
                F.get(right, no + d) == left[no],
                _bitmask_literal(sum(bit(e, d) for e in rows)),
            ).otherwise(_bitmask_literal(0))
            for d in diagonals
        )
        reached = with_insertions(state)
        kept = reached.bitwiseAND(equal)
        replaced = F.shiftleft(reached, stride)
        deleted = F.shiftleft(reached, stride - 1)
        band = _bitmask_literal(sum(bit(e, d) for e in rows for d in diagonals))
        return F.when(state == 0, state).otherwise(
            _bitwise_or_all([kept, replaced, deleted]).bitwiseAND(band)
        )

    def fewest_edits(state: Column) -> Column:
        return F.coalesce(
            *(
                F.when(
                    F.bit_get(state, last_diagonal + (e * stride + max_edits)) == 1, e
                )
                for e in rows
            )
        )

    last_diagonal = F.size(right) - F.size(left)
    final = F.aggregate(
        index_range(F.size(left)), _bitmask_literal(bit(0, 0)), advance, with_insertions
    )
    return F.when(F.abs(last_diagonal) <= max_edits, bind(final, fewest_edits))


def _bitmask_literal(bits: int) -> Column:
    return F.lit(bits).cast("bigint")


def _bitwise_or_all(words: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), words)
