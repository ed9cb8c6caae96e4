import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from convlab.llm import queries
from convlab.llm.quality.classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from convlab.llm.quality.network import fit_network
from convlab.llm.quality.vectors import learn_word_vectors, pool_features
from convlab.llm.tables import read_labels
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_words,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with prose for odd IDs and keyword lists for even IDs."""
    rng = random.Random(10)
    return [
        (
            doc_id,
            (" " if doc_id % 2 else " | ").join(
                generate_words(rng, rng.randrange(30, 90), 200)
            ),
        )
        for doc_id in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    invalid_labels = [(100, None), (101, 7), (None, 1), (5000, 0), (102, 0), (102, 1)]
    labels_df = make_labels_df(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(100)), (1, 1), *invalid_labels],
    )
    return train_quality_model(
        create_documents_df(spark, [*rows, rows[0], *EDGE_CASE_ROWS]),
        labels_df,
        max_examples=80,
    )


def test_drop_low_quality_filters_unlabelled_documents_and_preserves_columns(
    spark, rows, model
):
    high_quality_df = drop_low_quality(create_documents_df(spark, rows[100:]), model)
    assert to_sorted_tuples(high_quality_df.collect()) == to_sorted_tuples(
        create_documents_df(spark, rows[101::2]).collect()
    )


def test_every_row_is_scored_on_its_full_text(spark, rows, model):
    low_quality_suffix_row = (1, rows[1][1] * 20 + rows[0][1] * 3_000)
    edge_cases = [*EDGE_CASE_ROWS, (None, "x"), (None, "x"), low_quality_suffix_row]
    result = score_quality(create_documents_df(spark, edge_cases), model).collect()
    scores = dict(result)
    assert len(result) == len(edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[900] == pytest.approx(scores[901]) and scores[None] == pytest.approx(
        scores[903]
    )
    assert scores[1] < 0.5


def test_word_vectors_are_independent_of_partitioning(spark, rows):
    single_partition_vectors, multi_partition_vectors = (
        learn_word_vectors(create_documents_df(spark, rows, num_partitions))
        for num_partitions in (1, 5)
    )
    np.testing.assert_array_equal(
        single_partition_vectors.vocabulary, multi_partition_vectors.vocabulary
    )
    np.testing.assert_array_equal(
        single_partition_vectors.table, multi_partition_vectors.table
    )


def test_frequent_words_have_unique_vectors_and_rare_words_count_as_distinct(spark):
    frequent_words = [str(i) for i in range(2_000)]
    rare_words_text = " ".join(str(i) for i in range(2_000, 102_000))
    vectors = learn_word_vectors(
        create_documents_df(
            spark,
            [
                (0, rare_words_text),
                (1, " ".join(frequent_words)),
                (2, " ".join(frequent_words)),
            ],
        )
    )
    assert len(
        np.unique(pool_features(pa.array(frequent_words), vectors), axis=0)
    ) == len(frequent_words)
    assert pool_features(pa.array([rare_words_text]), vectors)[0, -2] == 1


def test_only_learned_half_of_word_vectors_is_serialized(spark, rows):
    serialized = pickle.dumps(learn_word_vectors(create_documents_df(spark, rows)))
    embeddings = pickle.loads(serialized).table
    assert len(serialized) < 0.55 * embeddings.nbytes
    np.testing.assert_array_equal(
        np.linalg.norm(np.hsplit(embeddings, 2)[0], axis=1), 1
    )


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(11)
    features = rng.normal(size=(12_000, 20))
    labels = (
        rng.random(12_000) < np.where(features[:, 0] * features[:, 1] > 0, 0.85, 0.15)
    ).astype(float)
    network = fit_network(features[:2_000], labels[:2_000])
    predicted = network.probabilities(features[2_000:])
    assert network.temperature > 1
    assert np.mean((predicted >= 0.5) == labels[2_000:]) > 0.7
    assert labels[2_000:][predicted >= 0.5].mean() == pytest.approx(
        predicted[predicted >= 0.5].mean(), abs=0.06
    )


def test_empty_inputs(spark):
    model = train_quality_model(
        create_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    assert to_sorted_tuples(
        score_quality(create_documents_df(spark, [(1, "any text")]), model).collect()
    ) == [(1, 0.5)]


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_df = (
        queries.quality_classifier(spark, medium_dir)
        .filter("held_out")
        .join(read_labels(spark, medium_dir), "doc_id")
    )
    assert (
        scored_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.9
    )
