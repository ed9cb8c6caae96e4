"""Test field and token profiling reports against pure-Python reference calculations."""

import math
from collections import Counter
from statistics import mean

import pytest

from convlab.queries import hashing, onehot, saved_models
from convlab.schema import CLICK_FIELDS, HASH_WIDTH
from tests import brute_force
from tests.builders import read_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return [
        row | {field: row[field] or "" for field in CLICK_FIELDS}
        for row in read_rows(awkward_dir, "ad_clicks")
    ]


@pytest.fixture(scope="module")
def halves(rows):
    labelled_rows = brute_force.labelled(rows)
    return [
        [row for row in labelled_rows if brute_force.half(row["click_id"]) == split]
        for split in ("train", "validation")
    ]


def test_unseen_feature_rates_match_reference(spark, awkward_dir, halves):
    (train_rows, validation_rows), expected = halves, []
    for field_no, field in enumerate(CLICK_FIELDS):
        train_values = {row[field] for row in train_rows}
        unseen = [
            row[field] for row in validation_rows if row[field] not in train_values
        ]
        expected.append(
            (
                field_no,
                len(validation_rows),
                len(unseen),
                len(set(unseen)),
                len(unseen) / len(validation_rows),
            )
        )
    assert (
        collect_sorted_tuples(onehot.unseen_feature_rates(spark, awkward_dir))
        == expected
    )


def test_label_leak_scan_matches_reference(spark, awkward_dir, rows):
    expected = []
    for field_no, field in enumerate(CLICK_FIELDS):
        counts = Counter((row["label"], row[field] != "") for row in rows)
        leaks_label = (
            counts[1, True] > 0 and counts[0, False] > 0 and counts[0, True] == 0
        )
        expected.append(
            (
                field_no,
                counts[1, True],
                counts[1, False],
                counts[0, True],
                counts[0, False],
                leaks_label,
            )
        )
    assert collect_sorted_tuples(onehot.label_leak_scan(spark, awkward_dir)) == expected


def test_single_field_auc_matches_reference(spark, awkward_dir, halves):
    (train_rows, validation_rows), expected = halves, []
    base_rate = mean(row["label"] for row in train_rows)
    for field_no, field in enumerate(CLICK_FIELDS):
        train_values = {row[field] for row in train_rows}
        rates = {
            value: mean(row["label"] for row in train_rows if row[field] == value)
            for value in train_values
        }
        auc = brute_force.auc(
            [rates.get(row[field], base_rate) for row in validation_rows],
            [row["label"] for row in validation_rows],
        )
        expected.append((field_no, pytest.approx(auc)))
    assert (
        collect_sorted_tuples(onehot.single_field_auc(spark, awkward_dir)) == expected
    )


def test_hash_collision_report_matches_reference(spark, awkward_dir, rows):
    tokens = set().union(*map(brute_force.tokens, rows))
    expected = []
    for width in hashing.COMPARED_WIDTHS:
        bucket_sizes = Counter(
            brute_force.md5(token) % width for token in tokens
        ).values()
        collision_sizes = [size for size in bucket_sizes if size > 1]
        expected.append(
            (
                width,
                len(tokens),
                len(bucket_sizes),
                len(collision_sizes),
                sum(collision_sizes),
                max(bucket_sizes),
            )
        )
    assert (
        collect_sorted_tuples(hashing.hash_collision_report(spark, awkward_dir))
        == expected
    )


def test_extreme_weight_tokens_match_reference(spark, awkward_dir, rows):
    tokens_by_bucket, expected = {}, []
    for token, count in Counter(
        token for row in rows for token in brute_force.tokens(row)
    ).items():
        tokens_by_bucket.setdefault(brute_force.md5(token) % HASH_WIDTH, []).append(
            (token, count)
        )
    weight_rows = [
        row for row in read_rows(awkward_dir, "model_weights") if row["idx"] >= 0
    ]
    for model in {row["model"] for row in weight_rows}:
        for side, sign in (("low", 1), ("high", -1)):
            for weight, idx in sorted(
                (sign * row["weight"], row["idx"])
                for row in weight_rows
                if row["model"] == model
            )[:5]:
                expected += [
                    (model, side, idx, sign * weight, *entry)
                    for entry in tokens_by_bucket.get(idx, [("", 0)])
                ]
    report_df = saved_models.extreme_weight_tokens(spark, awkward_dir)
    assert collect_sorted_tuples(
        report_df, "model", "side", "idx", "weight", "token", "n"
    ) == sorted(expected)
