"""Test that model size affects only the execution plan, not the results."""

import pytest
from pyspark.errors import SparkRuntimeException

from convlab.operators.scoring import INLINE_LIMIT_SETTING, score_hashed
from convlab.training import converged, descent
from convlab.training.experiments import sweep_hash_widths
from convlab.training.online import partial_fit
from convlab.training.passes import TrainingView
from convlab.training.rule import GradientDescent
from tests import brute_force
from tests.builders import click, model_weight_rows, table, collect_sorted_tuples

WIDE_VIEW = TrainingView(width=2**22)
FEATURES = [[0, WIDE_VIEW.width - 1], [0], [7, WIDE_VIEW.width - 1], [7]]
LABELS = [1, 0, 1, 0]
OPTIMIZER = GradientDescent(steps=2)
EXPECTED, _ = brute_force.gradient_descent(FEATURES, LABELS, OPTIMIZER.steps)


@pytest.fixture
def examples(spark):
    return spark.createDataFrame(
        list(zip(LABELS, FEATURES)), "label int, features array<int>"
    )


@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "inlined"])
def test_joined_and_inlined_scoring_give_same_results_and_errors(
    spark, configure, limit
):
    configure(INLINE_LIMIT_SETTING, limit)
    weights_df = table(
        spark,
        "model_weights",
        model_weight_rows("a", {-1: 0.5, 3: 1.0, 9: 2.0})
        + model_weight_rows("b", {9: 1.0}),
    )

    def compute_margins(*features):
        features_df = spark.createDataFrame(
            list(enumerate(features)), "id int, features array<int>"
        )
        return [
            margin
            for *_, margin in collect_sorted_tuples(
                score_hashed(features_df, weights_df, width=8), "model", "id", "margin"
            )
        ]

    assert compute_margins([3, 3, 7], [], None) == [2.5, 0.5, 0.5, 0, 0, 0]
    with pytest.raises(SparkRuntimeException, match="outside the width 8"):
        compute_margins([3, 9])


def test_fit_output_schema_is_independent_of_width(examples):
    narrow_weights_df = descent.fit(
        examples.filter("size(features) = 1"), TrainingView(width=8), OPTIMIZER
    )
    wide_weights_df = descent.fit(examples, WIDE_VIEW, OPTIMIZER)
    assert narrow_weights_df.dtypes == wide_weights_df.dtypes
    assert dict(collect_sorted_tuples(wide_weights_df)) == pytest.approx(EXPECTED)


def test_wide_model_supports_early_stopping_and_warm_start(spark, examples, output):
    early_stopping_df = descent.fit_with_early_stopping(
        examples, output, WIDE_VIEW, OPTIMIZER
    )
    warm_start_df = descent.continue_training(
        examples,
        table(spark, "model_weights", model_weight_rows("m", {-1: 1.0})),
        WIDE_VIEW,
        OPTIMIZER,
    )
    for weights_df in (early_stopping_df, warm_start_df):
        assert dict(
            collect_sorted_tuples(weights_df, "idx", "weight")
        ) == pytest.approx(EXPECTED)


def test_wide_model_supports_loss_history_width_sweep_and_online_training(
    spark, examples
):
    final_loss = brute_force.mean_log_loss(
        brute_force.probabilities(FEATURES, EXPECTED), LABELS
    )
    assert collect_sorted_tuples(
        descent.compute_loss_history(examples, [OPTIMIZER], WIDE_VIEW), "t", "log_loss"
    )[-1] == (2, pytest.approx(final_loss))
    assert (
        dict(
            collect_sorted_tuples(
                partial_fit(examples, None, WIDE_VIEW, passes=1), "idx", "weight"
            )
        )[WIDE_VIEW.width - 1]
        > 0
    )
    clicks_df = table(
        spark, "ad_clicks", [click(i, i % 2, f02=f"net{i % 2}") for i in range(20)]
    )
    assert collect_sorted_tuples(
        sweep_hash_widths(clicks_df, "click_id", [WIDE_VIEW.width], rule=OPTIMIZER),
        "width",
        "auc",
    ) == [(WIDE_VIEW.width, 1.0)]


def test_partial_fit_rejects_saved_model_exceeding_width(spark, examples):
    model_df = spark.createDataFrame(
        [(9, 1.0, 1.0)], "idx int, weight double, precision double"
    )
    with pytest.raises(ValueError, match="outside the width 8"):
        partial_fit(examples, model_df, TrainingView(width=8))


def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(converged, "_MAX_ITERATIONS", 1)
    with pytest.raises(converged.ConvergenceError):
        converged.fit_converged(
            spark.createDataFrame(
                [(1, [0]), (0, [1])], "label int, features array<int>"
            ),
            width=2,
        )
