import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from convlab.operators.metrics import auc_from_score_counts, evaluate, with_baseline
from tests import brute_force
from tests.builders import score, table, collect_sorted_tuples

ROWS_WITH_TIED_SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 0), (0.3, 1), (0.1, 0)]


def scores(spark, pairs):
    return table(
        spark,
        "score_log",
        (score(score_id, p, label) for score_id, (p, label) in enumerate(pairs)),
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.floats(0, 1) | st.floats(0.5, 0.5 + 1e-12), st.integers(0, 1)),
        min_size=20,
    )
)
def test_auc_matches_pairwise_reference(spark, pairs):
    assert evaluate(scores(spark, pairs), ["model"]).first().auc == pytest.approx(
        brute_force.auc(*zip(*pairs))
    )


def test_auc_matches_pyspark_ml_evaluator(spark):
    rng = np.random.default_rng(1)
    p = rng.random(3_000).round(3)
    scores_df = scores(spark, zip(p, (rng.random(3_000) < p).astype(int)))
    expected = BinaryClassificationEvaluator(rawPredictionCol="p", numBins=0).evaluate(
        scores_df
    )
    assert evaluate(scores_df, ["model"], rounded=True).first().auc == pytest.approx(
        expected
    )


def test_rounding_treats_floating_point_noise_as_tie(spark):
    scores_df = scores(spark, [(0.1 + 0.2, 1), (0.3, 0)])
    assert [
        evaluate(scores_df, ["model"], rounded).first().auc for rounded in (False, True)
    ] == [1.0, 0.5]


def test_auc_pair_counts_above_bigint_range_do_not_overflow(spark):
    scale = 10**12
    score_counts = [("m", 0.9, 4 * scale, 3 * scale), ("m", 0.1, 4 * scale, scale)]
    counts_df = spark.createDataFrame(
        score_counts, "model string, score double, n bigint, installs bigint"
    )
    assert auc_from_score_counts(counts_df, ["model"]).first().auc == pytest.approx(
        0.75
    )


def test_baseline_uses_training_install_rate(spark):
    rows = [("a", "train", 4, 1), ("a", "validation", 2, 2), ("b", "validation", 2, 1)]
    splits_df = spark.createDataFrame(
        rows, "model string, split string, n bigint, installs bigint"
    )
    validation_df = with_baseline(splits_df, ["model"]).filter("split = 'validation'")
    assert collect_sorted_tuples(validation_df, "model", "baseline_log_loss") == [
        ("a", pytest.approx(np.log(4))),
        ("b", None),
    ]
