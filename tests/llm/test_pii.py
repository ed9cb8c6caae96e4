"""Tests for PII detection. All names, addresses, numbers and credentials in this file are synthetic."""

import random
import re

import numpy as np

from convlab.llm.pii.detection import find_personal_data
from convlab.llm.pii.model import VoteCounts, fit_classifier, fit_label_model
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, to_sorted_tuples


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
]


def find_validated_pii_spans(text):
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in PII_RULES
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        "a.b@c.de",
        "x@y",
        "@",
        "_",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "😀é",
        "1.2.3.4",
        "256",
        "007",
        "+",
        "+49 (30) 1234-567",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[1],
        (None, "a@b.cc"),
        (500, "1 " * 100_000),
        (501, "é u@v.org 9.9.9.9 " * 5_000),
    ]
    result = find_personal_data(create_documents_df(spark, rows)).collect()
    actual = (
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.certain])
        for row in result
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, find_validated_pii_spans(text)) for doc_id, text in rows
    )


def test_weak_supervision_adds_spans_without_false_positives(spark):
    cases = {
        "call me on (212) 555-0142 today": [("local_phone", "(212) 555-0142")],
        "call +1 (212) 555-0142 today": [("phone", "+1 (212) 555-0142")],
        "write to jo [at] example [dot] org": [
            ("masked_email", "jo [at] example [dot] org")
        ],
        "SSN: 219-09-9999.": [("ssn", "219-09-9999")],
        "pay to DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "amex 378282246310005": [("card", "378282246310005")],
        "password=made0up0for0this0test": [("credential", "made0up0for0this0test")],
        "Dear Maria Invented, meet Dr. Zork Madeup": [
            ("name", "Maria Invented"),
            ("name", "Zork Madeup"),
        ],
        "order 9780000000000001 of version 1.2.3.400": [],
        "commit 0123456789abcdef0123 on Charles Street": [],
        "The General Public License": [],
        "a" * 300_000 + "@ 1": [],
    }
    texts = list(cases)
    for doc_id, spans in find_personal_data(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect():
        assert [(s.kind, texts[doc_id][s.start : s.end]) for s in spans] == cases[
            texts[doc_id]
        ]


def test_label_model_recovers_reliabilities_and_classifier_outperforms_majority_vote():
    rng, n_samples = np.random.default_rng(5), 20_000
    reliability = np.array([0.97, 0.65, 0.7, 0.8])
    true_labels = np.where(rng.random(n_samples) < 0.3, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((n_samples, 4)) < reliability, 1, -1)
        * (rng.random((n_samples, 4)) < 0.9)
    )
    zeros = np.zeros(n_samples, dtype=np.int64)
    vote_counts = VoteCounts(zeros, zeros, zeros, votes, zeros + 1)
    label_model = fit_label_model(vote_counts)
    np.testing.assert_allclose(label_model.reliability, reliability, atol=0.02)
    classifier = fit_classifier(vote_counts, label_model)
    margin = votes @ classifier.by_vote + classifier.by_shape[0] + classifier.by_word[0]
    assert (
        np.mean(np.sign(margin) == true_labels)
        > np.mean(np.sign(votes.sum(axis=1) - 0.5) == true_labels) + 0.03
    )


def test_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
