"""Candidate spans, their votes and the final decision, in built-in functions and without a shuffle of text."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal, bind
from convlab.llm import corpus
from convlab.llm.pii.labelers import ENTITY_TYPES, LABELERS, EntityType
from convlab.llm.pii.model import (
    SHAPES,
    WORD_BUCKETS,
    SpanClassifier,
    VoteCounts,
    fit_classifier,
    fit_label_model,
)
from convlab.workspace import store

_CONTEXT_CHARACTERS = 40
_CHARACTERS_PER_SHAPE = 8


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per input row: `doc_id` and its `spans`, ordered as in `KINDS` and then by start.

    A span has `kind`, `start` and exclusive `end` in code points from 0, the classifier's `probability`, and
    `certain`. Certain spans (e-mail addresses, and IP addresses, cards and international phone numbers that
    pass their checks) are always reported. Other candidates are if their probability reaches `threshold` and
    they do not lie inside another reported span. The classifier is trained on all candidates of `docs`.

    Null and empty texts have no spans. Rows are independent, so ids may be null or repeated. An empty table
    gives an empty result.
    """
    voted = store(apply_labelers(docs))
    counts = count_votes(voted)
    return classify(voted, fit_classifier(counts, fit_label_model(counts)), threshold)


def apply_labelers(docs: DataFrame) -> DataFrame:
    """`doc_id` and its `candidates`, each with the labelers' votes and the classifier's other features."""
    text = F.col("text")
    by_kind = (
        F.when(text.rlike(kind.hint), _extract_candidates(text, no, kind))
        for no, kind in enumerate(ENTITY_TYPES)
    )
    return corpus.select_texts(docs).select(
        "doc_id", F.flatten(F.array_compact(F.array(*by_kind))).alias("candidates")
    )


def count_votes(voted: DataFrame) -> VoteCounts:
    """At most kinds × shapes × word buckets × 3^labelers rows reach the driver."""
    columns = ["kind", "shape", "word", *LABELERS]
    rows = voted.select(F.inline("candidates")).groupBy(*columns).count().collect()
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, len(columns) + 1)
    return VoteCounts(
        table[:, 0], table[:, 1], table[:, 2], table[:, 3:-1], table[:, -1]
    )


def classify(
    voted: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """The result of `find_personal_data` under a classifier, which may come from another corpus."""

    def scored(candidate: Column) -> Column:
        place = (
            candidate[field].alias(field)
            for field in ("kind", "start", "end", "certain")
        )
        return F.struct(*place, classifier.probability(candidate).alias("probability"))

    accepted = F.filter(
        F.transform("candidates", scored),
        lambda s: s["certain"] | (s["probability"] >= threshold),
    )
    names = array_literal([kind.name for kind in ENTITY_TYPES], "string")
    spans = F.transform(
        F.sort_array(_drop_nested_spans(accepted)),
        lambda s: s.withField("kind", names[s["kind"]]),
    )
    return voted.select("doc_id", spans.alias("spans"))


def _extract_candidates(text: Column, number: int, kind: EntityType) -> Column:
    """No built-in gives the places of all matches, so they follow from the lengths of matches and gaps."""

    def describe(value: Column, end: Column, before: Column, after: Column) -> Column:
        size_class = F.least(
            F.floor(F.length(value) / _CHARACTERS_PER_SHAPE), F.lit(SHAPES // 2 - 1)
        )
        last_word = F.lower(
            F.regexp_extract(before, r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1)
        )
        return F.struct(
            F.lit(number).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            kind.certain(value).alias("certain"),
            (2 * size_class + value.contains(" ").cast("int"))
            .cast("int")
            .alias("shape"),
            F.pmod(F.hash(last_word), F.lit(WORD_BUCKETS)).alias("word"),
            *(
                ballot.alias(name)
                for name, ballot in zip(LABELERS, kind.votes(value, before, after))
            ),
        )

    def located(values: Column, gaps: Column) -> Column:
        def candidate(end: Column, no: Column) -> Column:
            before = F.right(gaps[no], F.lit(_CONTEXT_CHARACTERS))
            after = F.left(gaps[no + 1], F.lit(2))
            return F.when(
                kind.plausible(values[no]),
                bind(before, lambda b: describe(values[no], end, b, after)),
            )

        strides = F.transform(
            values, lambda value, no: F.length(gaps[no]) + F.length(value)
        )
        return F.array_compact(
            F.transform(corpus.prefix_scan(strides, lambda a, b: a + b), candidate)
        )

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return bind(
        matches,
        lambda values: bind(
            F.split(text, kind.pattern), lambda gaps: located(values, gaps)
        ),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Without the uncertain spans that lie inside another."""

    def keyed(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], ~span["certain"], span.alias("span")
        )

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda s, no: s["certain"]
            | (s["end"] > F.coalesce(F.get(reach, no - 1), F.lit(0))),
        )

    return bind(
        F.sort_array(F.transform(spans, keyed))["span"],
        lambda ordered: bind(
            corpus.prefix_scan(ordered["end"], F.greatest),
            lambda reach: uncovered(ordered, reach),
        ),
    )
