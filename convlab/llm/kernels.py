"""NumPy helpers for per-task text processing: byte buffers, tokenization and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
# Maps each byte value to a class. A word is a run of bytes of the same class, and class 0 marks delimiters.
WHITESPACE_BYTE_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))

_ROW_BYTES = 256
# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with contiguous storage; row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @classmethod
    def of(cls, rows: Iterable[np.ndarray], dtype: type) -> "Ragged":
        rows = list(rows)
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an integer or boolean array aligned with `values`."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes and return the sort indices and the sorted hashes.

    Sorting values is several times faster than `argsort`, so the indices are packed into the low bits. A second
    pass reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into nonempty slices of about `text_bytes` to bound the size of intermediate arrays.

    A single text longer than `text_bytes` is never split.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        boundaries = [
            *np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // text_bytes)),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_utf8_buffer`."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including the end offset, as a uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine the hashes of two consecutive parts into a hash of the whole sequence."""
    return mix64(left * _GOLDEN + right)


def hash_words(
    texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES, lower: bool = True
) -> Ragged:
    """Return a 64-bit hash of every whole word in each text. `lower` only lowercases A-Z."""
    data, offsets = to_utf8_buffer(texts)
    classes = np.frombuffer(data.translate(byte_classes) + b"\0", np.uint8)
    is_boundary = is_run_start(classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(classes[boundaries])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]

    windows = uint64_windows(data.lower() if lower else data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    if len(long_words := np.flatnonzero(lengths > 8)):
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_indices = positions_within_rows(n_extra_chunks) + 1
        chunk_starts = np.repeat(starts[long_words], n_extra_chunks) + 8 * chunk_indices
        chunk_hashes = mix64(
            windows[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[long_words], n_extra_chunks) - chunk_starts, 8
                )
            ]
        )
        hashes[long_words] += np.add.reduceat(
            combine_hashes(chunk_hashes, chunk_indices.view(np.uint64)),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
    return Ragged(
        combine_hashes(hashes, lengths.view(np.uint64)),
        np.searchsorted(starts, offsets),
    )
