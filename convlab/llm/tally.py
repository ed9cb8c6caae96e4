"""Count 64-bit keys across a corpus and join the counts back to the documents, using packed rows.

A corpus has several n-grams per word, so shuffling one row per n-gram would take ten times the size of the text.
Instead, documents are hash-partitioned into blocks and keys into shards, both of a fixed size. The distinct keys
of each (block, shard) pair are shuffled as one compressed row. This limits skew: a hot key reaches its shard only
once per block, and duplicate texts are distributed across all blocks.

    blocks --explode--> partial counts --count_table--> total counts
    partial counts joined to total counts by shard --look_up--> lookup results
    blocks joined to lookup results by block --with_counts--> output
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.llm import kernels
from convlab.llm.kernels import Ragged

BLOCK_BYTES = 6 * 2**20

# Extra key bits beyond those needed to address every byte of the corpus. The total is capped at 64.
_SPARE_BITS = 22


@dataclass(frozen=True)
class Tally:
    """Key counter with `parts` blocks and `parts` shards. Under one key in ten million collides at `key_bits` bits."""

    parts: int
    key_bits: int

    @classmethod
    def sized_for(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Tally":
        """Size the counter for `texts`. Tasks need about 30x `block_bytes` of memory; larger blocks give fewer, larger rows."""
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
        n_partitions = max(
            math.ceil(total_bytes / block_bytes),
            2 * texts.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            n_partitions, min(64, max(total_bytes.bit_length(), 26) + _SPARE_BITS)
        )

    def blocks(self, texts: DataFrame) -> DataFrame:
        """Add a `block` column derived only from the row's content, so it is deterministic across task retries."""
        return texts.withColumn(
            "block", F.pmod(F.xxhash64(*texts.columns), F.lit(self.parts))
        )

    def explode(
        self, blocks: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        """Apply `extract_keys` to the texts and return the distinct `keys` and their `counts` per `block` and `shard`."""

        def count_block_keys(block_rows: pa.Table) -> pa.Table:
            keys = self._shortened(extract_keys(block_rows["text"].combine_chunks()))
            keys.sort()
            run_starts = np.flatnonzero(kernels.is_run_start(keys))
            keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
            shards = keys // (2**self.key_bits // self.parts + 1)
            shard_starts = np.flatnonzero(kernels.is_run_start(shards))
            offsets = np.append(shard_starts, len(keys))
            return pa.table(
                {
                    "block": np.full(len(shard_starts), block_rows["block"][0].as_py()),
                    "shard": shards[shard_starts].astype(np.int64),
                    "keys": pa.array(
                        [
                            _pack_sorted(shard_keys)
                            for shard_keys in Ragged(keys, offsets)
                        ],
                        pa.binary(),
                    ),
                    "counts": pa.array(
                        [
                            _pack(shard_counts)
                            for shard_counts in Ragged(counts, offsets)
                        ],
                        pa.binary(),
                    ),
                }
            )

        return blocks.groupBy("block").applyInArrow(
            count_block_keys, "block long, shard long, keys binary, counts binary"
        )

    def count_table(self, partial_counts: DataFrame, min_count: int = 1) -> DataFrame:
        """Sum `counts` across blocks for each `shard`, keeping the `keys` that occur at least `min_count` times."""

        def sum_counts(shard_rows: pa.Table) -> pa.Table:
            keys, key_indices = np.unique(
                _unpack_sorted_column(shard_rows["keys"]).values, return_inverse=True
            )
            counts = np.zeros(len(keys), dtype=np.uint64)
            np.add.at(counts, key_indices, _unpack_column(shard_rows["counts"]).values)
            is_frequent = counts >= min_count
            return pa.table(
                {
                    "shard": shard_rows["shard"][:1],
                    "keys": [_pack_sorted(keys[is_frequent])],
                    "counts": [_pack(counts[is_frequent])],
                }
            )

        return partial_counts.groupBy("shard").applyInArrow(
            sum_counts, "shard long, keys binary, counts binary"
        )

    def look_up(self, partial_counts: DataFrame, total_counts: DataFrame) -> DataFrame:
        """Left-join the keys of each (block, shard) row to their total `counts`, using 0 for unmatched keys."""

        def join_shard(shard_rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
            keys = np.append(
                _unpack_sorted_column(shard_totals["keys"]).values, ~np.uint64(0)
            )
            counts = np.append(
                _unpack_column(shard_totals["counts"]).values, np.uint64(0)
            )
            lookup_keys = _unpack_sorted_column(shard_rows["keys"])
            key_indices = np.searchsorted(keys, lookup_keys.values)
            joined_counts = Ragged(
                counts[key_indices] * (keys[key_indices] == lookup_keys.values),
                lookup_keys.offsets,
            )
            return shard_rows.select(["block", "shard"]).append_column(
                "counts", pa.array(map(_pack, joined_counts), pa.binary())
            )

        by_shard = partial_counts.groupBy("shard").cogroup(
            total_counts.groupBy("shard")
        )
        return by_shard.applyInArrow(
            join_shard, "block long, shard long, counts binary"
        )

    def with_counts(
        self,
        blocks: DataFrame,
        lookup_results: DataFrame,
        process_block: Callable[
            [pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table
        ],
        schema: str,
    ) -> DataFrame:
        """Call `process_block(rows, get_counts)` per block. `get_counts` requires all the block's keys and returns their counts."""

        def join_block(block_rows: pa.Table, block_lookups: pa.Table) -> pa.Table:
            def get_counts(keys: np.ndarray) -> np.ndarray:
                sort_order, sorted_keys = kernels.sort_hashes(keys)
                ranks = (
                    np.cumsum(
                        kernels.is_run_start(self._shortened(sorted_keys)),
                        dtype=np.int32,
                    )
                    - 1
                )
                del sorted_keys
                counts = np.empty(len(keys), dtype=np.int64)
                counts[sort_order] = _unpack_column(
                    block_lookups.sort_by("shard")["counts"]
                ).values.view(np.int64)[ranks]
                return counts

            return process_block(block_rows, get_counts)

        return (
            blocks.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(join_block, schema)
        )

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (64 - self.key_bits)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress each of the eight byte planes separately, so that near-constant planes take almost no space."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.nbytes)
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_numbers(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return planes.T.flatten().view("<u8")


def _unpack_column(column: pa.ChunkedArray) -> Ragged:
    return Ragged.of(map(_unpack_numbers, column), np.uint64)


def _unpack_sorted_column(column: pa.ChunkedArray) -> Ragged:
    return Ragged.of(
        (np.cumsum(_unpack_numbers(packed)) for packed in column), np.uint64
    )
