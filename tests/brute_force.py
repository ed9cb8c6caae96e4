"""Slow, simple reference implementations used to verify the library's results."""

import hashlib
import json
import math

import numpy as np

from convlab.schema import APP_ATTRIBUTES, CLICK_FIELDS, LEAK_FREE_FIELDS


def md5(text):
    return int.from_bytes(hashlib.md5(text.encode()).digest())


def half(key):
    return "train" if md5(f"32:{key}") % 2**32 < 2**31 else "validation"


def pairs(row):
    return {(field_no, row[field] or "") for field_no, field in enumerate(CLICK_FIELDS)}


def tokens(row, fields=LEAK_FREE_FIELDS, without=None):
    values = {
        field_no: row[field] or ""
        for field_no, field in enumerate(fields)
        if field != without
    }
    return {
        str(field_no) + "".join(filter(str.isascii, value))
        for field_no, value in values.items()
    }


def features(row, width=32768, fields=LEAK_FREE_FIELDS, without=None):
    return sorted(md5(token) % width for token in tokens(row, fields, without))


def labelled(rows):
    return [row for row in rows if row["label"] in (0, 1)]


def filter_valid_scores(scores):
    return [
        row for row in labelled(scores) if row["p"] is not None and 0 <= row["p"] <= 1
    ]


def parse_response(response_body):
    """Parse an app lookup response into its status and the seven app attributes."""
    try:
        results = json.loads(response_body)["results"]
    except (ValueError, KeyError, TypeError):
        results = None
    if not isinstance(results, list) or not results:
        return ["not_found" if results == [] else "error", *[None] * 7]
    first_result = results[0] if isinstance(results[0], dict) else {}
    accepted_types = {"string": [str], "bigint": [int], "double": [int, float]}
    if any(
        type(first_result.get(key)) not in accepted_types[data_type]
        for _, key, data_type in APP_ATTRIBUTES
    ):
        return ["incomplete", *[None] * 7]
    return ["ok", *(first_result[key] for _, key, _ in APP_ATTRIBUTES)]


def auc(p, labels):
    """Compute ROC AUC by comparing every install with every non-install."""
    p, labels = np.asarray(p), np.asarray(labels)
    signs = np.sign(np.subtract.outer(p[labels == 1], p[labels == 0]))
    return (signs.mean() + 1) / 2 if signs.size else None


def mean_log_loss(p, labels):
    return float(
        -np.mean(np.log(np.where(np.asarray(labels) == 1, p, 1 - np.asarray(p))))
    )


def probabilities(feature_lists, weights):
    margins = np.array(
        [
            sum(weights.get(idx, 0.0) for idx in (-1, *indices))
            for indices in feature_lists
        ]
    )
    return 1 / (1 + np.exp(-margins))


def design_matrix(feature_lists):
    """Return the observed feature indices, with the intercept (-1) first, and a dense matrix of their counts."""
    indices = sorted({-1, *(idx for row in feature_lists for idx in row)})
    rows = [
        np.bincount(np.searchsorted(indices, [-1, *row]), minlength=len(indices))
        for row in feature_lists
    ]
    return indices, np.array(rows, float)


def gradient_descent(
    feature_lists, labels, steps=50, step_size=1.0, l2=1e-6, tolerance=0.0, start=None
):
    """Fit a logistic regression and return the weights by index and the number of steps taken."""
    indices, x = design_matrix(feature_lists)
    w = np.array([(start or {-1: 1.0}).get(idx, 0.0) for idx in indices])
    for t in range(1, steps + 1):
        update = (
            step_size
            / math.sqrt(t)
            * (l2 * w + x.T @ (1 / (1 + np.exp(-x @ w)) - labels) / len(x))
        )
        w = w - update
        if t > 1 and np.linalg.norm(update) < tolerance * max(1, np.linalg.norm(w)):
            break
    return dict(zip(indices, w)), t
