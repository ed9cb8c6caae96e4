"""Split texts into overlapping stretches so that identical substrings fall in stretches with the same anchor.

A window is a substring of length `min_bytes`. Its anchor is the minimum hash of its k-mers, the shorter substrings
it contains (a minimizer; Roberts et al., 2004), and so depends only on the window's content. A stretch is a run
of consecutive windows with the same minimizer. Each window belongs to exactly one stretch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from convlab.llm import corpus, kernels

_POSITION_BITS = 20
_WINDOWS_PER_STEP = 2**15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MAX_WINDOW_BYTES = 2**_POSITION_BITS - _WINDOWS_PER_STEP


def split_by_minimizer(
    segments: DataFrame, min_bytes: int, kmers_per_window: int
) -> DataFrame:
    """Split `(key, offset, text)` rows into one row per stretch, with its `anchor`, content `digest` and `place`.

    `place` holds the document `key` and the range of window start positions in that document. Each anchor is
    selected from `kmers_per_window` k-mers. A smaller value means longer k-mers, so stretches that share an
    anchor are shorter and more similar.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.split_batches(batches):
            runs, digests = [np.empty((4, 0), np.int64)], []
            for row_idx, (offset, text) in enumerate(
                zip(batch["offset"].to_pylist(), batch["text"].to_pylist())
            ):
                for chunk_start in range(
                    0, len(text) - min_bytes + 1, _WINDOWS_PER_STEP
                ):
                    chunk = text[
                        chunk_start : chunk_start + _WINDOWS_PER_STEP + min_bytes - 1
                    ]
                    anchors, starts, ends = find_minimizer_runs(
                        chunk, min_bytes, kmers_per_window
                    )
                    runs.append(
                        np.array(
                            [
                                np.full(len(starts), row_idx),
                                anchors,
                                starts + offset + chunk_start,
                                ends + offset + chunk_start,
                            ]
                        )
                    )
                    digests += [
                        xxhash.xxh3_128_digest(chunk[start : end + min_bytes - 1])
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ]
            row_indices, anchors, starts, ends = np.hstack(runs)
            columns = [
                batch["key"].take(row_indices),
                starts.astype(np.int32),
                ends.astype(np.int32),
            ]
            locations = pa.StructArray.from_arrays(columns, ["key", "start", "end"])
            yield pa.record_batch(
                [anchors, pa.array(digests, pa.binary()), locations],
                ["anchor", "digest", "place"],
            )

    return segments.mapInArrow(
        split_partition,
        f"anchor long, digest binary, place struct<key:{corpus.KEY_TYPE},start:int,end:int>",
    )


def find_minimizer_runs(
    text: bytes, min_bytes: int, kmers_per_window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each stretch's anchor, start window and exclusive end window. `text` must be at least `min_bytes` long."""
    hashes = kernels.uint64_windows(text)[: len(text) - 7] * _MULTIPLIER
    for step in _doubling_steps(8, min_bytes - kmers_per_window + 1):
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * _MULTIPLIER + hashes[step:]
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, kmers_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = np.flatnonzero(kernels.is_run_start(minimizers))
    return (
        hashes[minimizers[starts] & (2**_POSITION_BITS - 1)].view(np.int64),
        starts,
        np.append(starts[1:], len(minimizers)),
    )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step
