"""Test models with no exact expected output against their optimal loss or on validation data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from convlab.operators.sampling import (
    TRAIN_VALIDATION_SPLIT,
    VALIDATION,
    in_split,
    filter_labelled,
)
from convlab.plans.alternatives import train_forest, train_tuned_model
from convlab.sources.tables import read_table
from convlab.training.converged import L2_CANDIDATES, fit_converged
from convlab.training.forest import InstallForest
from tests import brute_force
from tests.builders import collect_sorted_tuples


def regularized_log_loss(x, labels, w, l2=1e-6):
    margins = x @ w
    return np.mean(np.logaddexp(0, margins) - labels * margins) + l2 / 2 * w[1:] @ w[1:]


def min_regularized_log_loss(x, labels, l2=1e-6):
    """Return the minimum regularized log loss, using Newton's method in the span of the examples."""
    u, singular_values, _ = np.linalg.svd(x[:, 1:], full_matrices=False)
    x = np.column_stack([x[:, 0], u * singular_values])
    penalty = np.append(0, np.full(x.shape[1] - 1, l2))
    w = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = x.T * (p * (1 - p)) @ x / len(x) + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - labels) / len(x) + penalty * w)
    return regularized_log_loss(x, labels, w)


@pytest.mark.parametrize("label", [0, 1])
def test_converged_weights_are_finite_for_single_class_data(spark, label):
    examples_df = spark.range(4).select(
        F.lit(label).alias("label"), F.array(F.lit(2)).alias("features")
    )
    (_, intercept), coefficient_row = collect_sorted_tuples(
        fit_converged(examples_df, width=4)
    )
    assert coefficient_row == (2, 0.0)
    assert 20 < intercept * (2 * label - 1) < 30


@pytest.mark.parametrize("job", ["tuned", "forest"])
def test_validation_labels_and_install_times_do_not_leak_into_predictions(
    spark, awkward_dir, output, job
):
    clicks_df = TRAIN_VALIDATION_SPLIT.assign(
        filter_labelled(read_table(spark, awkward_dir, "ad_clicks")), "click_id"
    )
    flipped_label = F.when(in_split(VALIDATION), 1 - F.col("label")).otherwise(
        F.col("label")
    )

    def fit_predict(df):
        if job == "tuned":
            return collect_sorted_tuples(
                train_tuned_model(df, "click_id", output), "click_id", "p", "l2"
            )
        catalog_df = read_table(spark, awkward_dir, "app_catalog")
        return collect_sorted_tuples(
            train_forest(df, catalog_df, "click_id", output), "click_id", "p"
        )

    perturbed_df = clicks_df.withColumns(
        {"label": flipped_label, "install_time": F.lit("soon")}
    )
    np.testing.assert_allclose(
        fit_predict(perturbed_df), fit_predict(clicks_df), rtol=1e-6
    )
    (metrics,) = output.read_latest("metrics").collect()
    assert None not in (metrics.log_loss, metrics.baseline_log_loss, metrics.auc)
    if job == "tuned":
        losses = dict(
            output.read_latest("candidates").select("l2", "log_loss").collect()
        )
        assert sorted(losses) == sorted(L2_CANDIDATES)
        assert output.read_latest("predictions").first().l2 == min(
            losses, key=losses.get
        )


def test_saved_forest_predicts_xor_interaction(spark, output):
    clicks_df = spark.range(4_000).selectExpr(
        "id",
        "string(id % 3 = 0) AS a",
        "string(id % 4 = 0) AS b",
        "int((id % 3 = 0) <> (id % 4 = 0)) AS label",
    )
    forest = InstallForest.fit(clicks_df, ["a", "b"], "id")
    with output.commit() as version:
        forest.save(version)
    predictions = collect_sorted_tuples(
        InstallForest.load(output.latest()).predict(clicks_df, ["id", "label"])
    )
    assert predictions == collect_sorted_tuples(
        forest.predict(clicks_df, ["id", "label"])
    )
    _, labels, p = zip(*predictions)
    assert len(set(p)) <= 4
    assert brute_force.auc(p, labels) == 1
