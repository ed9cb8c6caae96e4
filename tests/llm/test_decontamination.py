import random
import re

import pytest

from convlab.llm import queries
from convlab.llm.decontamination import drop_contaminated, find_contamination
from convlab.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_words,
    find_true_runs,
)
from tests.sql_check import assert_matches_sql


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows, benchmark_items, window):
    ngram_index = {}
    for item_id, text in benchmark_items:
        item_words = words(text)
        width = min(window, len(item_words))
        for start in range(len(item_words) - width + 1 if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + width]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        doc_words, matched_ids = words(text), set()
        is_contaminated = [False] * len(doc_words)
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_words) - width + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + width])):
                    matched_ids |= item_ids
                    is_contaminated[start : start + width] = [True] * width
        yield doc_id, len(doc_words), find_true_runs(is_contaminated), sorted(
            matched_ids
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.fixture(scope="module")
def planted():
    """Return overlapping documents and benchmark items, with a small vocabulary so many fingerprints match by chance."""
    rng = random.Random(2)
    sources = [
        generate_words(rng, length, 12) for length in (40, 25, 11, 10, 9, 7, 5, 3)
    ] + [["la"] * 14]
    items = [(i * 7, " ".join(item)) for i, item in enumerate(sources)]
    items += [
        (100, "Ünïcödé İ"),
        (101, None),
        (102, "?!"),
        (None, "upper CASE"),
        items[0],
        (0, "blank line"),
    ]
    rows = []
    for doc_id in range(80):
        item = rng.choice(sources)
        start = rng.choice([0, rng.randrange(len(item))])
        doc_words = [
            *generate_words(rng, rng.randrange(12), 12),
            *item[start : start + rng.randrange(8, 16)],
            *generate_words(rng, doc_id % 9, 12),
        ]
        rows.append((doc_id, rng.choice([" ", ", ", "\n"]).join(doc_words).upper()))
    long_text = " ".join([*generate_words(rng, 50_000), *sources[1]])
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (2, "the same id"),
        (200, long_text),
        *EDGE_CASE_ROWS,
    ], items


@pytest.mark.parametrize(
    ("window", "gram", "broadcast_bytes"), [(10, 5, 10**8), (10, 2, 0), (6, 6, 10**8)]
)
def test_contamination_matches_brute_force(
    spark, configure, planted, window, gram, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    rows, items = planted
    result = find_contamination(
        create_documents_df(spark, rows), make_benchmark_df(spark, items), window, gram
    ).collect()
    actual = to_sorted_tuples(
        (r.doc_id, r.n_words, [tuple(span) for span in r.spans], r.item_ids)
        for r in result
    )
    assert actual == to_sorted_tuples(brute_force_decontaminate(rows, items, window))


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c d e f g h i j k"), (2, "a b c d e f g h i x"), (None, None)]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "A b c d e f g h i j z")])
    )
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(
        row for row in docs_df.collect() if row.doc_id != 1
    )


def test_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert to_sorted_tuples(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).collect()
    ) == [(1, 2, [], [])]


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.benchmark_decontamination(spark, small_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_DECONTAMINATION_SQL, small_dir)
