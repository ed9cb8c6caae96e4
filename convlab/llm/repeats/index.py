"""Run-length encoded Burrows-Wheeler transform (BWT) of one shard, with suffix array samples at run boundaries.

This is the r-index layout (Gagie, Navarro and Prezza, 2018). A suffix shares its longest common prefix (LCP) with
one of its two neighbours in the suffix array. Within a run, neighbours are preceded by the same byte, so their
LCP is that of the previous text position minus one. Only the sampled suffixes need to be compared directly; the
matching statistics for all other positions are derived in a single pass over the text.
"""

from dataclasses import dataclass

import numpy as np

from convlab.llm import kernels

_COMPARED_WORDS = 2**18


@dataclass(frozen=True)
class Passages:
    """Concatenated passages, each with its own terminator. `room` is each position's distance to that terminator."""

    data: bytes
    room: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, data: bytes, offsets: np.ndarray) -> "Passages":
        starts = offsets + np.arange(len(offsets))
        remaining_bytes = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(
            starts[-1]
        )
        return cls(
            np.insert(np.frombuffer(data, np.uint8), offsets[1:], 0).tobytes(),
            remaining_bytes,
            starts[:-1],
        )

    def symbols(self) -> np.ndarray:
        """Return the bytes as integers, numbering terminators from 256 so that no match crosses a passage boundary."""
        symbols = np.frombuffer(self.data, np.uint8).astype(np.int64)
        symbols[self.room == 0] = 256 + np.arange(len(self.starts))
        return symbols


@dataclass(frozen=True)
class RunLengthIndex:
    """The symbol, length, and first and last suffix positions of each BWT run."""

    heads: np.ndarray
    lengths: np.ndarray
    first_suffix: np.ndarray
    last_suffix: np.ndarray

    @classmethod
    def build(cls, passages: Passages) -> "RunLengthIndex":
        symbols = passages.symbols()
        suffix_array = sort_suffixes(symbols)
        bwt = symbols[suffix_array - 1]
        run_starts = np.flatnonzero(kernels.is_run_start(bwt))
        run_lengths = np.diff(run_starts, append=len(bwt))
        return cls(
            bwt[run_starts],
            run_lengths,
            suffix_array[run_starts],
            suffix_array[run_starts + run_lengths - 1],
        )

    def matching_statistics(self, passages: Passages) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position."""
        left = self.last_suffix[:-1]
        right = self.first_suffix[1:]
        lcp = _common_prefix_lengths(passages, left, right)
        positions = np.arange(len(passages.data))
        match_ends = positions.copy()
        match_ends[left] += lcp
        match_ends[right] = np.maximum(match_ends[right], right + lcp)
        return np.maximum.accumulate(match_ends) - positions


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    n_symbols = len(symbols)
    bits = max(n_symbols, int(symbols.max())).bit_length()
    suffix_array = np.empty(n_symbols, np.int64)
    rank = np.empty(n_symbols, np.int64)
    slots = np.arange(n_symbols)
    suffixes = np.arange(n_symbols)
    keys = symbols
    prefix_length = 1
    while len(slots):
        if 3 * bits < 64:
            packed = np.sort(keys << bits | suffixes)
            keys = packed >> bits
            suffixes = packed & (2**bits - 1)
        else:
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            suffixes = suffixes[sort_order]
        is_group_start = kernels.is_run_start(keys)
        group_rank = np.maximum.accumulate(slots * is_group_start)
        suffix_array[slots], rank[suffixes] = suffixes, group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_rank[tied] << bits | rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _common_prefix_lengths(
    passages: Passages, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing more 64-bit words per iteration as fewer pairs remain."""
    windows = kernels.uint64_windows(passages.data)
    max_lcp = np.minimum(passages.room[left], passages.room[right])
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        n_words = max(1, min(_COMPARED_WORDS // len(active_pairs), 256))
        offsets = np.minimum(
            lcp[active_pairs, None] + 8 * np.arange(n_words),
            max_lcp[active_pairs, None],
        )
        diffs = (
            windows[left[active_pairs, None] + offsets]
            ^ windows[right[active_pairs, None] + offsets]
        )
        mismatch_idx = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(mismatch_idx)), mismatch_idx]
        equal_bytes = np.bitwise_count(~first_diff & (first_diff - 1)) // 8
        lcp[active_pairs] += np.where(
            first_diff == 0, 8 * n_words, 8 * mismatch_idx + equal_bytes
        )
        active_pairs = active_pairs[
            (first_diff == 0) & (lcp[active_pairs] < max_lcp[active_pairs])
        ]
    return np.minimum(lcp, max_lcp)
