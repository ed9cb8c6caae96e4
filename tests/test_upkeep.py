import numpy as np
import pytest

from convlab.operators.calibration import calibrate
from convlab.plans import upkeep
from convlab.sources.tables import read_table
from tests import brute_force
from tests.builders import read_rows, score, table, collect_sorted_tuples


def isotonic_fit(rows):
    """Return the distinct scores and their isotonic regression fit, using the min-max formula.

    The fitted value at index i is the maximum over start <= i of the minimum over end >= i
    of the mean label in [start, end].
    """
    scores, score_indices = np.unique([row["p"] for row in rows], return_inverse=True)
    cum_counts, cum_installs = (
        np.append(0, np.bincount(score_indices, w).cumsum())
        for w in (None, [row["label"] for row in rows])
    )
    return scores, [
        max(
            (
                (cum_installs[i + 1 :] - cum_installs[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(scores))
    ]


def test_calibration_matches_min_max_formula(spark, awkward_dir, output):
    rows = brute_force.filter_valid_scores(read_rows(awkward_dir, "score_log"))
    expected = {}
    for model in {row["model"] for row in rows}:
        model_rows = [row for row in rows if row["model"] == model]
        train_rows = [row for row in model_rows if row["split"] == "train"]
        curve = isotonic_fit(train_rows) if train_rows else ([0, 1], [0, 1])
        expected |= {row["score_id"]: np.interp(row["p"], *curve) for row in model_rows}
    calibrated_df = upkeep.calibrate_scores(
        read_table(spark, awkward_dir, "score_log"), output
    )
    assert dict(
        collect_sorted_tuples(calibrated_df, "score_id", "calibrated_p")
    ) == pytest.approx(expected)


def test_saved_curve_calibrates_new_scores_and_report_shows_lower_log_loss(
    spark, output
):
    train_rows = [
        score(score_id, p, label, split="train")
        for score_id, (p, label) in enumerate([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)])
    ]
    upkeep.calibrate_scores(
        table(spark, "score_log", [*train_rows, score(9, 0.7, 1)]), output
    )
    assert collect_sorted_tuples(output.read_latest("report")) == [
        ("m", 1, pytest.approx(-np.log(0.7)), pytest.approx(-np.log(0.75)))
    ]
    new_scores_df = table(
        spark,
        "score_log",
        [score(score_id, p, None) for score_id, p in enumerate([0.0, 0.3, 0.5, 0.9])],
    )
    calibrated_rows = collect_sorted_tuples(
        calibrate(new_scores_df, output.read_latest("curves")),
        "score_id",
        "calibrated_p",
    )
    assert [p for _, p in calibrated_rows] == pytest.approx([0, 0.25, 0.5, 1])
