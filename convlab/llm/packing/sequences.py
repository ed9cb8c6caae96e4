"""Split documents into token chunks, pack the chunks into sequences, and assemble the padded sequences."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convlab.llm import corpus, kernels
from convlab.llm.packing import cutting_stock
from convlab.llm.tokenizing import BATCH_BYTES, SharedTokenizer
from convlab.operators.running import with_dense_index
from convlab.workspace import store

SEQUENCE_LENGTH = 2048

_ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into chunks of `sequence_length` tokens.

    Only a document's last chunk may be shorter. Each chunk has `doc_id`, `start` (its offset in the document),
    `length`, `doc_tokens` and `ids` (little-endian uint32 values). A null or empty text produces one chunk
    containing only `eos_id`. Rows are processed independently, so document ids may be null or duplicated.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.split_batches(batches, BATCH_BYTES):
            tokens = tokenizer.encode(batch["text"])
            ids = np.insert(tokens.values.astype(_ID_TYPE), tokens.offsets[1:], eos_id)
            doc_lengths = tokens.lengths + 1
            chunk_counts = -(-doc_lengths // sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = kernels.positions_within_rows(chunk_counts) * sequence_length
            lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
            chunk_bytes = kernels.to_binary_array(
                ids, kernels.lengths_to_offsets(lengths) * _ID_TYPE.itemsize
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
                chunk_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return corpus.select_texts(docs).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack chunks into sequences, assigning each a dense, zero-based `sequence_id` and an `offset`.

    `chunks` must have `doc_id`, `start` and a `length` between 1 and `sequence_length`. Other columns are passed
    through, except that existing `sequence_id` and `offset` columns are replaced. Duplicate chunks are packed
    separately, and empty input produces an empty result.

    Chunks are contiguous within a sequence, and no sequence has enough unused space for a chunk from a later
    one. Only the histogram of exact lengths is collected for the planner. Chunks of equal length are ranked by
    hash to mix the documents, and each rank range fills the sequences of one packing pattern.
    """
    has_valid_length = F.col("length").between(1, sequence_length)
    keyed_chunks = store(
        chunks.select(
            F.when(has_valid_length, F.col("length").cast("bigint"))
            .otherwise(0)
            .alias("size"),
            F.xxhash64("doc_id", "start").alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").dropFields("sequence_id", "offset").alias("piece"),
        )
    )
    sizes, counts = (
        np.array(sorted(keyed_chunks.groupBy("size").count().collect()), dtype=np.int64)
        .reshape(-1, 2)
        .T
    )
    if 0 in sizes:
        raise ValueError(
            f"{counts[0]} pieces have a length outside 1 to {sequence_length}"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(
            sizes, cutting_stock.fill_bins(sizes, counts, sequence_length)
        )
    )

    rank = F.col("idx")
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(rank.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assignments = (
        with_dense_index(
            keyed_chunks.select("size", "draw", "piece.length", "serial"),
            [F.col("size"), F.col("draw"), F.col("serial")],
        )
        .join(F.broadcast(slots), "size")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (idx - first_rank) div per_sequence"),
        )
        .select(
            "serial",
            "sequence_id",
            (F.sum("length").over(offset_window) - F.col("length")).alias("offset"),
        )
    )
    # Assignments are computed from lengths alone, so the token data is shuffled only once.
    return keyed_chunks.join(assignments.hint("shuffle_hash"), "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Each row has `sequence_id`, `n_tokens`, the chunks' `doc_ids` and `offsets`, and the concatenated `ids`.
    The ids are padded to `sequence_length` unless `n_tokens` is a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    pad_tokens = F.array_repeat(F.lit(np.array(pad_id, _ID_TYPE).tobytes()), pad_length)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        corpus.concat_bytes(F.concat("pieces.ids", pad_tokens)).alias("ids"),
    )


def _build_slot_table(
    sizes: np.ndarray, plan: Iterable[tuple[np.ndarray, int]]
) -> pa.Table:
    """Build a lookup table of the rank range for each (pattern, size) pair. Chunks are ranked by ascending size."""
    slots, num_sequences = [], 0
    for pattern, repeat_count in plan:
        slots += [
            (sizes[i], num_sequences, pattern[i], repeat_count)
            for i in np.flatnonzero(pattern)
        ]
        num_sequences += repeat_count
    size, first_sequence, per_sequence, repeat_counts = (
        np.array(sorted(slots), dtype=np.int64).reshape(-1, 4).T
    )
    rank_bounds = kernels.lengths_to_offsets(per_sequence * repeat_counts)
    return pa.table(
        {
            "size": size,
            "first_rank": rank_bounds[:-1],
            "end_rank": rank_bounds[1:],
            "per_sequence": per_sequence,
            "first_sequence": first_sequence,
        }
    )
