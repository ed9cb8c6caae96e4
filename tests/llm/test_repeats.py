import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from convlab.llm.kernels import lengths_to_offsets
from convlab.llm.repeats import removal
from convlab.llm.repeats.index import Passages, RunLengthIndex, sort_suffixes
from convlab.llm.repeats.removal import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    to_sorted_tuples,
    find_true_runs,
)


def brute_force_substring_dedup(rows, min_bytes):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[pos : pos + min_bytes]
        for _, data in encoded
        for pos in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded:
        removed = np.zeros(len(data), dtype=bool)
        for pos in range(len(data) - min_bytes + 1):
            if counts[data[pos : pos + min_bytes]] > 1:
                removed[pos : pos + min_bytes] = True
        yield doc_id, len(data), find_true_runs(removed), np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=4))
def test_index_stores_bwt_and_finds_longest_matches(texts):
    passages = Passages.of(
        b"".join(texts), lengths_to_offsets([len(text) for text in texts])
    )
    symbols = passages.symbols().tolist()
    index = RunLengthIndex.build(passages)
    suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert np.repeat(index.heads, index.lengths).tolist() == [
        symbols[pos - 1] for pos in suffix_array
    ]
    assert sort_suffixes(passages.symbols() << 20).tolist() == suffix_array

    suffixes = [text[pos:] for text in texts for pos in range(len(text) + 1)]
    expected_lengths = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert index.matching_statistics(passages).tolist() == expected_lengths


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(400, 2**18), (24, 1)])
def test_substring_dedup_matches_brute_force(spark, min_bytes, shard_bytes):
    """With one-byte shards, any anchor with a few variants is oversized, which forces its passages to be re-split."""
    rng = random.Random(14)

    def random_text(length, alphabet="abcdefgé😀 "):
        return "".join(rng.choices(alphabet, k=length))

    base = random_text(4 * min_bytes)
    min_repeat = random_text(min_bytes, "klmnop")
    too_short = random_text(min_bytes - 1, "klmnop")
    texts = [
        "".join(apply_random_edits(rng, base, rng.randrange(4), "xyè"))
        for _ in range(40)
    ]
    texts += [
        random_text(rng.randrange(min_bytes))
        + min_repeat
        + random_text(rng.randrange(min_bytes))
        for _ in range(30)
    ]
    texts += [
        f"1{too_short}2",
        f"3{too_short}4",
        too_short,
        "q" * min_bytes,
        "r" * (min_bytes + 1),
        "st" * 3_000,
    ]
    texts += [
        min_repeat[:10],
        min_repeat[10:],
        (intra_doc_repeat := random_text(2 * min_bytes))
        + random_text(60_000)
        + intra_doc_repeat,
    ]
    duplicate_row = (200, random_text(min_bytes))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, base),
        (0, random_text(900)),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeats(
        create_documents_df(spark, rows), min_bytes, shard_bytes
    ).collect()
    actual = (
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept))
        for r in result
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, min_bytes)
    )


def test_resplit_reads_only_documents_with_hot_anchors(spark, monkeypatch):
    rng = random.Random(15)
    base = rng.choices("abcdefgh", k=120)
    texts = ["".join(apply_random_edits(rng, base, 3, "xyz")) for _ in range(40)]
    rows = list(
        enumerate(
            [*texts, *("".join(rng.choices("klmnopqr", k=120)) for _ in range(100))]
        )
    )
    input_counts = []
    original_cut_passages = removal._cut_passages

    def spy_cut_passages(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_cut_passages(texts_df, *args)

    monkeypatch.setattr(removal, "_cut_passages", spy_cut_passages)
    result = remove_repeats(create_documents_df(spark, rows), 24, 1).collect()
    actual = (
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept))
        for r in result
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, 24)
    )
    assert input_counts[0] == 140 and 0 < max(input_counts[1:]) <= 40


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
