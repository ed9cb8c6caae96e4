import math
import random
from collections import Counter

import pytest

from convlab.llm.backoff import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_words,
)


def words(text):
    return tuple((text or "").encode().lower().split())


def ngram_counts(text, order):
    tokens = words(text)
    return Counter(
        tokens[end - n : end]
        for end in range(1, len(tokens) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_backoff_scores(rows, reference, order, backoff=0.4):
    corpus_counts = Counter()
    for _, text in rows if reference is None else reference:
        corpus_counts.update(ngram_counts(text, order))
    for doc_id, text in rows:
        counts = (
            corpus_counts - ngram_counts(text, order)
            if reference is None
            else corpus_counts
        )
        tokens = words(text)
        score = 0.0
        n_unseen = 0
        n_backed_off = 0
        for end in range(1, len(tokens) + 1):
            ngram = tokens[max(0, end - order) : end]
            factor = 1.0
            while ngram and not counts[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            score += math.log10(
                factor
                * (
                    counts[ngram] / counts[ngram[:-1]]
                    if ngram
                    else 1 / max(counts[()], 1)
                )
            )
            n_unseen = n_unseen + (not ngram)
            n_backed_off = n_backed_off + (factor < 1)
        yield doc_id, len(tokens), n_unseen, n_backed_off, score, (
            10 ** (-score / len(tokens)) if tokens else None
        )


def make_corpus(seed):
    rng = random.Random(seed)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(40), 14)).upper())
        for doc_id in range(60)
    ]
    long_word_rows = [(70, "x" * 70_000 + "a w1"), (71, "x" * 70_000 + "b w1")]
    return [
        *rows,
        rows[1],
        (None, "w1 w2\tw3"),
        (2, "w1 W2 w3 " * 20_000),
        *long_word_rows,
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("order", "reference"), [(3, None), (5, make_corpus(7)), (1, [])]
)
def test_scores_match_brute_force(spark, order, reference):
    rows = make_corpus(6)
    reference_df = None if reference is None else create_documents_df(spark, reference)
    result = score_documents(
        create_documents_df(spark, rows), reference_df, order, block_bytes=30_000
    ).collect()
    for actual, expected in zip(
        to_sorted_tuples(result),
        to_sorted_tuples(brute_force_backoff_scores(rows, reference, order)),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_score_matches_hand_computed_example(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "a b c z")]),
        create_documents_df(spark, [(2, "a b a"), (3, "b c")]),
    ).collect()
    assert 10**row.log10_score == pytest.approx(
        2 / 5 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 * 1 / 5)
    )
    assert (row.n_unseen, row.n_backed_off) == (1, 2)


def test_empty_input(spark):
    assert score_documents(create_documents_df(spark, [])).collect() == []
