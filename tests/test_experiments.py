"""Test each experiment against dense reference models fitted individually."""

from datetime import timedelta

import pytest

from convlab.operators import hashed
from convlab.operators.sampling import filter_labelled
from convlab.schema import CLICK_FIELDS, LEAK_FREE_FIELDS
from convlab.sources.tables import read_table
from convlab.training import descent, experiments
from convlab.training.rule import GradientDescent
from tests import brute_force
from tests.builders import model_weight_rows, read_rows, table, collect_sorted_tuples

OPTIMIZER = GradientDescent(steps=2)


@pytest.fixture(scope="module")
def clicks(spark, awkward_dir):
    return filter_labelled(read_table(spark, awkward_dir, "ad_clicks"))


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return brute_force.labelled(read_rows(awkward_dir, "ad_clicks"))


@pytest.fixture(scope="module")
def halves(rows):
    return [
        [row for row in rows if brute_force.half(row["click_id"]) == split]
        for split in ("train", "validation")
    ]


def encode_rows(rows, **encoding):
    return [brute_force.features(row, **encoding) for row in rows], [
        row["label"] for row in rows
    ]


def expected_trial_metrics(train, validation, **encoding):
    weights, _ = brute_force.gradient_descent(
        *encode_rows(train, **encoding), steps=OPTIMIZER.steps
    )
    features, labels = encode_rows(validation, **encoding)
    p = brute_force.probabilities(features, weights)
    metrics = brute_force.mean_log_loss(p, labels), brute_force.auc(p.round(12), labels)
    return pytest.approx([len(train), len(labels), sum(labels), *metrics])


def collect_metrics_by_trial(results):
    return {name: metrics for name, *metrics in results.collect()}


def draw(row):
    return brute_force.md5(f"32:{row['click_id']}") % 2**32


def test_feature_set_comparison_matches_reference(clicks, halves):
    feature_sets = {"all": CLICK_FIELDS, "two": ["f02", "app_id"]}
    results = experiments.compare_feature_sets(
        clicks, "click_id", feature_sets, rule=OPTIMIZER
    )
    assert collect_metrics_by_trial(results) == {
        name: expected_trial_metrics(*halves, fields=fields)
        for name, fields in feature_sets.items()
    }


def test_ablation_preserves_indices_of_remaining_fields(clicks, halves):
    fields = LEAK_FREE_FIELDS[:12]
    results = experiments.field_ablation(clicks, "click_id", fields, rule=OPTIMIZER)
    assert collect_metrics_by_trial(results) == {
        name: expected_trial_metrics(*halves, fields=fields, without=name)
        for name in ["none", *fields]
    }


def test_hash_width_sweep_handles_divisors_and_non_divisors_of_max_width(
    clicks, halves
):
    results = experiments.sweep_hash_widths(
        clicks, "click_id", [8, 100, 512], rule=OPTIMIZER
    )
    assert collect_metrics_by_trial(results) == {
        width: expected_trial_metrics(*halves, width=width) for width in (8, 100, 512)
    }


def test_learning_curve_matches_reference_when_small_samples_skip_most_blocks(
    clicks, halves, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    (train, validation), rates_per_mille = halves, [100, 250, 500]
    expected = {
        rate: expected_trial_metrics(
            [row for row in train if draw(row) < rate * 2**32 // 1000], validation
        )
        for rate in rates_per_mille
    }
    assert (
        collect_metrics_by_trial(
            experiments.learning_curve(
                clicks, "click_id", rates_per_mille, rule=OPTIMIZER
            )
        )
        == expected
    )


def test_cross_validation_matches_reference(clicks, rows):
    expected = {
        fold: expected_trial_metrics(
            [row for row in rows if draw(row) % 3 != fold],
            [row for row in rows if draw(row) % 3 == fold],
        )
        for fold in range(3)
    }
    assert (
        collect_metrics_by_trial(
            experiments.cross_validate(clicks, "click_id", folds=3, rule=OPTIMIZER)
        )
        == expected
    )


def test_backtest_trains_only_on_earlier_weeks(clicks, rows):
    def get_week_start(row):
        return row["received_at"].date() - timedelta(row["received_at"].weekday())

    expected = {
        week: expected_trial_metrics(
            [row for row in rows if get_week_start(row) < week],
            [row for row in rows if get_week_start(row) == week],
        )
        for week in sorted(set(map(get_week_start, rows)))[1:]
    }
    assert (
        collect_metrics_by_trial(
            experiments.weekly_backtest(clicks, "received_at", OPTIMIZER)
        )
        == expected
    )


def test_loss_history_records_loss_after_each_step(clicks, rows):
    features, labels = encode_rows(rows)

    def expected_loss(steps, step_size):
        weights = (
            brute_force.gradient_descent(features, labels, steps, step_size)[0]
            if steps
            else {-1: 1.0}
        )
        return pytest.approx(
            brute_force.mean_log_loss(
                brute_force.probabilities(features, weights), labels
            )
        )

    loss_history = descent.compute_loss_history(
        hashed.encode(clicks, ["label"]),
        [GradientDescent(2, 0.5), GradientDescent(2, 2.0)],
    )
    assert collect_sorted_tuples(loss_history) == [
        (step_size, t, expected_loss(t, step_size))
        for step_size in (0.5, 2.0)
        for t in range(3)
    ]


def test_warm_start_resumes_from_each_saved_model(spark, clicks, rows):
    features, labels = encode_rows(rows)
    initial_weights = {
        "full": {-1: -2.0, features[0][0]: 0.5},
        "no intercept": {features[1][3]: -3.0},
    }
    saved_weights = table(
        spark,
        "model_weights",
        [
            row
            for name, weights in initial_weights.items()
            for row in model_weight_rows(name, weights)
        ],
    )
    trained = descent.continue_training(
        hashed.encode(clicks, ["label"]), saved_weights, rule=OPTIMIZER
    ).collect()
    for name, weights in initial_weights.items():
        expected, _ = brute_force.gradient_descent(
            features, labels, OPTIMIZER.steps, start=weights
        )
        assert {
            row.idx: row.weight for row in trained if row.model == name
        } == pytest.approx(expected)
