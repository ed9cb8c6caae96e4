"""Test batch job outputs that are not covered by their query results."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression
from convlab.plans import exports
from convlab.sources.tables import read_table
from convlab.training.rule import GradientDescent
from tests.builders import (
    body,
    line,
    model_weight_rows,
    record,
    response,
    lookup_result,
    table,
    collect_sorted_tuples,
)


def with_fast_optimizer(model):
    return replace(model, rule=GradientDescent(steps=2))


@pytest.fixture
def lines(spark, small_dir):
    return read_table(spark, small_dir, "click_lines")


@pytest.fixture
def responses(spark, small_dir):
    return read_table(spark, small_dir, "app_lookups")


def test_enriched_log_has_32_fields_per_line(spark, output):
    texts = [
        record("1\textra", app_id="a"),
        record(app_id="b"),
        record(app_id="c"),
        record(app_id="c"),
        "cut",
    ]
    lines = table(
        spark,
        "click_lines",
        [line(line_id, text) for line_id, text in enumerate(texts)],
    )
    bodies = {
        "a": body(lookup_result(averageUserRating=4)),
        "b": body(lookup_result(primaryGenreName="Ca\tfé\ns")),
    }
    responses = table(
        spark,
        "app_lookups",
        [response(fetch_id, *entry) for fetch_id, entry in enumerate(bodies.items())],
    )
    exports.export_enriched_log(lines, responses, output)

    assert collect_sorted_tuples(spark.read.text(output.latest().location("text"))) == [
        (record("1", app_id="a") + "\t4+\tUSD\t4.0\t6014\tGames\tFree\t120",),
        (record("0", app_id="b") + "\t4+\tUSD\t4.5\t6014\tCa fé s\tFree\t120",),
    ]
    assert collect_sorted_tuples(output.read_latest("lookups"), "status", "n") == [
        ("no_response", 2),
        ("ok", 2),
    ]
    assert collect_sorted_tuples(output.read_latest("rejected"), "line") == [("cut",)]


def test_exported_examples_are_compatible_with_pyspark_ml(spark, lines, output):
    exports.export_training_sets(lines, output, width=64)
    train = spark.read.parquet(output.latest().location("examples/split=train"))
    assert LogisticRegression(maxIter=1).fit(train).numFeatures == 64
    assert (
        output.read_latest("examples").count() + output.read_latest("rejected").count()
        == lines.count()
    )


def test_rescoring_replaces_previous_scores(spark, output):
    lines = table(spark, "click_lines", [line(1, "\t" * 23), line(2, "\t" * 22)])
    for model_name in ("first", "second"):
        exports.score_lines(
            lines,
            table(spark, "model_weights", model_weight_rows(model_name, {-1: 0.0})),
            output,
        )
    assert collect_sorted_tuples(output.read_latest("scores")) == [(1, "second", 0.5)]
    assert collect_sorted_tuples(
        output.read_latest("rejected"), "line_id", "reason"
    ) == [(2, "too_short")]
