import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convlab.llm import queries, tokenizing
from convlab.llm.packing import cutting_stock
from convlab.llm.packing.sequences import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from convlab.llm.tokenizing import Encoder, SharedTokenizer, default_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_words,
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 300)
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = Encoder(reference_tokenizer.to_str())
    rng = random.Random(12)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "Word",
        "'s",
        "'",
        "é",
        "\xa0",
        " ",
        "\x85",
        "\x1c",
        "😀",
        "1",
        ".",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(12)))
            for _ in range(500)
        ]
        actual = [token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


def test_column_generation_outperforms_first_fit_decreasing():
    """First-fit decreasing needs 11/9 of the optimal number of bins on this input."""
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 1000
    assert cutting_stock.solve(sizes, demand, 100).uses.sum() == 9000


@pytest.mark.parametrize("seed", range(20))
def test_plans_meet_demand_exactly_and_stay_near_lp_relaxation(seed):
    rng = np.random.default_rng(seed)
    sizes = np.unique(rng.integers(1, 65, rng.integers(1, 40)))
    demand = rng.integers(1, [3, 1_000, 10**11][seed % 3], len(sizes))
    plan = cutting_stock.solve(sizes, demand, 64)
    assert (plan.uses @ plan.patterns == demand).all() and (
        plan.patterns @ sizes <= 64
    ).all()
    assert (
        plan.uses.sum()
        <= cutting_stock.solve_relaxation(sizes, demand, 64).uses.sum() + 2
    )


@pytest.mark.parametrize("capacity", [64, 1_025, 2_048, 10_001])
def test_bins_are_filled_until_no_remaining_item_fits(capacity):
    rng = np.random.default_rng(capacity)
    sizes = np.unique([1, 2, 3, capacity - 1, capacity, *rng.integers(1, capacity, 40)])
    remaining_demand = rng.integers(1, 1_000, len(sizes))
    for pattern, n_bins in list(
        cutting_stock.fill_bins(sizes, remaining_demand, capacity)
    ):
        remaining_demand -= n_bins * pattern
        free_capacity = capacity - pattern @ sizes
        assert (
            n_bins > 0
            and free_capacity >= 0
            and (sizes[remaining_demand > 0] > free_capacity).all()
        )
    assert not remaining_demand.any()


@pytest.mark.parametrize(
    "lengths", [[1] * 4_096, [2_045] * 8 + [1, 2] * 8, [1_021, 1_027] * 8]
)
def test_packing_fills_sequences_using_exact_chunk_lengths(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    packed_df = pack_chunks(
        spark.createDataFrame(rows, "doc_id long, start long, length long")
    )
    sequence_lengths = packed_df.groupBy("sequence_id").sum("length").collect()
    assert dict(sequence_lengths) == dict.fromkeys(range(sum(lengths) // 2_048), 2_048)


def test_documents_round_trip_through_packed_sequences(spark, plain_ids):
    rng = random.Random(13)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(50))))
        for doc_id in range(80)
    ]
    rows += [*EDGE_CASE_ROWS, rows[0], (None, "no id"), (100, "long text " * 20_000)]
    sequences_df = assemble_sequences(
        pack_chunks(
            chunk_documents(
                create_documents_df(spark, rows), SharedTokenizer(spark), 100
            ),
            100,
        ),
        100,
        pad_id=255,
    )
    actual_chunks = []
    for sequence in sequences_df.collect():
        token_ids, n_tokens = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.n_tokens,
        )
        assert (
            token_ids[n_tokens:]
            == ([] if n_tokens.bit_count() == 1 else [255] * (100 - n_tokens))
            and n_tokens <= 100
        )
        actual_chunks += [
            (doc_id, token_ids[start:end])
            for doc_id, start, end in zip(
                sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], n_tokens]
            )
        ]
    encoded_docs = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert to_sorted_tuples(actual_chunks) == to_sorted_tuples(
        (doc_id, token_ids[start : start + 100])
        for doc_id, token_ids in encoded_docs
        for start in range(0, len(token_ids), 100)
    )


def test_query_packs_all_tokens_with_under_one_percent_padding(
    spark, medium_dir, plain_ids
):
    tokens_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    sequence_lengths = defaultdict(int)
    packed_token_counts = defaultdict(int)
    for chunk in (
        queries.sequence_packing(spark, medium_dir).orderBy("offset").collect()
    ):
        chunk_tokens = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            chunk_documents(create_documents_df(spark, []), SharedTokenizer(spark))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="outside 1 to 8"):
        pack_chunks(
            spark.range(1).select(
                F.col("id").alias("doc_id"),
                F.lit(0).alias("start"),
                F.lit(9).alias("length"),
            ),
            8,
        )
