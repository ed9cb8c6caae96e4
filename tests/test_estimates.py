"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from convlab.operators import sketches
from convlab.queries import estimates
from tests import brute_force
from tests.builders import click, append_table_file, read_rows, score


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more distinct scores and values than the sketches can hold, using several tied and skewed distributions."""
    directory = tmp_path_factory.mktemp("crowded")
    rng = np.random.default_rng(3)
    num_rows = 12_000
    score_transforms = {
        "smooth": lambda x: x,
        "near 0": lambda x: x * 1e-200,
        "near 1": lambda x: 1 - (1 - x) * 1e-11,
        "half tied": lambda x: np.where(abs(x - 0.6) < 0.25, 0.6, x),
        "constant": lambda x: np.full_like(x, 0.3),
        "reversed": lambda x: 1 - x,
    }
    for part in range(3):
        base_scores = rng.random(num_rows)
        labels = (rng.random(num_rows) < base_scores**4 / 10).astype(int)
        rows = (
            score(0, p, y, model)
            for model, transform in score_transforms.items()
            for p, y in zip(transform(base_scores), labels)
        )
        append_table_file(directory, "score_log", rows)
        categories = rng.choice(
            ["", "1.1%", "1.0%", "0.7%", "other"],
            num_rows,
            p=[0.33, 0.011, 0.01, 0.007, 0.642],
        )
        values = (
            f"{part}-{i}" if value == "other" else value
            for i, value in enumerate(categories)
        )
        append_table_file(
            directory, "ad_clicks", (click(0, f05=value) for value in values)
        )
    return str(directory)


@pytest.fixture(params=["awkward_dir", "medium_dir", "crowded_dir"])
def data_dir(request, monkeypatch):
    if request.param == "crowded_dir":
        monkeypatch.setattr(sketches, "_TASKS_PER_MERGER", 2)
    return request.getfixturevalue(request.param)


def load_scores_by_group(data_dir):
    """Return the sorted non-install scores and install scores for each (model, split)."""
    groups = defaultdict(lambda: ([], []))
    for row in brute_force.filter_valid_scores(read_rows(data_dir, "score_log")):
        groups[row["model"], row["split"]][row["label"]].append(row["p"])
    return {
        group: [np.sort(scores) for scores in by_label]
        for group, by_label in groups.items()
    }


def test_approx_roc_auc_is_within_error_bound(spark, data_dir):
    groups = load_scores_by_group(data_dir)
    for row in estimates.approx_roc_auc(spark, data_dir).collect():
        negatives, positives = groups.pop((row.model, row.split))
        exact = brute_force.auc(
            [*negatives, *positives], [0] * len(negatives) + [1] * len(positives)
        )
        assert (row.n, row.installs) == (
            len(negatives) + len(positives),
            len(positives),
        )
        assert row.auc == pytest.approx(exact, abs=0.001)
    assert not groups


def test_approx_roc_curve_is_within_error_bound(spark, data_dir):
    curves = defaultdict(dict)
    for row in estimates.approx_roc_curve(spark, data_dir).collect():
        curves[row.model, row.split][row.fpr_percent] = row.tpr
    groups = {
        group: by_label
        for group, by_label in load_scores_by_group(data_dir).items()
        if all(map(len, by_label))
    }
    assert curves.keys() == groups.keys()
    for group, by_label in groups.items():
        assert sorted(curves[group]) == list(range(101))
        x = np.arange(101) / 100
        y = np.array([curves[group][percent] for percent in range(101)])
        assert (np.diff(y) >= 0).all() and y[0] >= 0 and y[-1] == 1

        thresholds = np.append(np.unique(np.concatenate(by_label)), 2)[::-1]
        fpr, tpr = (
            1 - np.searchsorted(scores, thresholds) / len(scores) for scores in by_label
        )
        # Compare with the exact curve along each anti-diagonal (constant FPR + TPR), where both axes have equal error.
        assert np.abs(np.interp(x + y, fpr + tpr, fpr) - x).max() < 0.001


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = load_scores_by_group(data_dir)
    rows = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * sum(
        len(scores) > 0 for by_label in groups.values() for scores in by_label
    )
    for row in rows:
        scores = groups[row.model, row.split][row.label]
        assert row.n == len(scores) and row.p in scores
        assert (
            (scores < row.p).mean() - 0.001
            <= row.pct / 100
            <= (scores <= row.p).mean() + 0.001
        )


def test_approx_frequent_features_are_within_error_bound(spark, data_dir):
    clicks = read_rows(data_dir, "ad_clicks")
    exact = Counter(pair for row in clicks for pair in brute_force.pairs(row))
    estimated = {
        (field_idx, value): n
        for field_idx, value, n in estimates.approx_frequent_features(
            spark, data_dir
        ).collect()
    }
    assert {
        pair for pair, n in exact.items() if n >= 0.01 * len(clicks)
    } <= estimated.keys()
    for pair, n in estimated.items():
        assert exact[pair] >= 0.008 * len(clicks)
        assert abs(n - exact[pair]) <= 0.001 * len(clicks)


def test_approx_vocab_growth_is_within_error_bound(spark, data_dir):
    clicks, first_seen = read_rows(data_dir, "ad_clicks"), {}
    for row in sorted(clicks, key=lambda row: row["received_at"], reverse=True):
        first_seen |= dict.fromkeys(brute_force.pairs(row), row["received_at"].date())
    new_value_counts = Counter(
        (field_idx, day) for (field_idx, _), day in first_seen.items()
    )
    days = {row["received_at"].date() for row in clicks}
    rows = estimates.approx_vocab_growth(spark, data_dir).collect()
    assert len(rows) == 24 * len(days)
    for field_idx, day, cardinality in rows:
        exact = sum(
            new_value_counts[field_idx, first_seen_day]
            for first_seen_day in days
            if first_seen_day <= day
        )
        assert cardinality == pytest.approx(exact, rel=0.04, abs=1)
