import random
from fractions import Fraction
from itertools import combinations

import pytest

from convlab.llm.jaccard.components import find_connected_components
from convlab.llm.jaccard.join import (
    Settings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from convlab.workspace import scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    to_sorted_tuples,
    generate_words,
)


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, threshold):
    return {
        (max(a, b), min(a, b))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and len(x & y) >= Fraction(str(threshold)) * (len(x) + len(y) - len(x & y))
    }


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with clusters near the similarity threshold, a chain of small edits, a shared passage and short texts."""
    rng, texts = random.Random(8), []
    for length, n_copies in [(150, 50), (60, 25), (14, 10), (400, 4)]:
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(5), "xyz")
            for _ in range(n_copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 5, "xyz"))
    shared_passage = generate_words(rng, 60)
    long_text = generate_words(rng, 30_000)
    texts += [
        shared_passage + generate_words(rng, rng.randrange(25)) for _ in range(30)
    ]
    texts += [
        long_text,
        long_text[2_000:],
        *(["a", "b", "c", "d", "e"][:n] for n in (1, 4, 4, 5)),
        list("abcdefghi"),
        list("abcdefgh"),
    ]
    rng.shuffle(texts)
    return [
        *(
            (doc_id, rng.choice([" ", "\n\t"]).join(words).title())
            for doc_id, words in enumerate(texts)
        ),
        *EDGE_CASE_ROWS,
    ]


def test_clusters_match_brute_force(spark, rows):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    labels = connected_components(shingle_sets, links(shingle_sets, 0.8))
    result = cluster_near_duplicates(
        create_documents_df(spark, rows), Settings(tile_size=8)
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def test_similar_pairs_match_brute_force(spark, rows):
    min_id_by_shingles = {
        shingles(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, rows), Settings(3, 0.7, orders=5, tile_size=16)
    )
    assert to_sorted_tuples(pairs_df.collect()) == to_sorted_tuples(
        links({doc_id: s for s, doc_id in min_id_by_shingles.items()}, 0.7)
    )
    expected = (
        (doc_id, min_id_by_shingles[s] if (s := shingles(text, 3)) else doc_id)
        for doc_id, text in rows
    )
    assert to_sorted_tuples(membership_df.collect()) == to_sorted_tuples(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    expected = [(1, "a b"), (2, "c"), (3, None), (4, ""), (5, ""), (None, "alone")]
    result_df = drop_near_duplicates(
        create_documents_df(spark, [*expected, (1, "a b"), (2, "A  B"), (None, "a b")])
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        create_documents_df(spark, expected).collect()
    )


def test_connected_components_on_shuffled_path_graph(spark):
    path = random.Random(9).sample(range(12), 12)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(path, path[1:])], "high long, low long"
    )
    with scratch(spark) as materialize:
        assert to_sorted_tuples(
            find_connected_components(edges_df, materialize).collect()
        ) == to_sorted_tuples((node, 0) for node in range(1, 12))


def test_connected_components_on_star_with_duplicate_edges_and_random_graph(spark):
    rng = random.Random(10)
    pairs = [(2_000, leaf) for leaf in range(1_000, 3_000, 3)] * 2 + [
        rng.sample(range(-150, 150), 2) for _ in range(170)
    ]
    labels = connected_components({node for pair in pairs for node in pair}, pairs)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    with scratch(spark) as materialize:
        actual = find_connected_components(edges_df, materialize).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
