"""Stronger alternatives to the model trained with 50 gradient descent steps.

Each job takes labelled clicks with a `split` column, fits on the train split only, and returns `predictions`
for the deduplicated validation clicks. It also writes the model and `metrics` comparing it to the baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.operators import hashed
from convlab.operators.enrichment import apps_from_catalog, attributes_as_text, enrich
from convlab.operators.metrics import evaluate, with_baseline
from convlab.operators.sampling import (
    TRAIN,
    VALIDATION,
    in_split,
    compute_install_rates,
)
from convlab.operators.scoring import score_hashed
from convlab.schema import ENRICHED_FIELDS
from convlab.sources.models import WEIGHTS, named
from convlab.sources.outputs import Output, Version
from convlab.training.converged import tune_l2
from convlab.training.forest import InstallForest
from convlab.workspace import materialize


def train_tuned_model(clicks: DataFrame, key: str, output: Output) -> DataFrame:
    """Train the hashed logistic model with the best `l2` penalty; write each penalty's holdout loss to `candidates`."""
    examples = materialize(hashed.encode(clicks, [key, "split", "label"]))
    tuned = tune_l2(examples.filter(in_split(TRAIN)), key)
    with output.commit() as version:
        version.write("candidates", tuned.candidates)
        weights = version.write(WEIGHTS, named(tuned.weights, "tuned"))
        scores = score_hashed(examples.filter(in_split(VALIDATION)).distinct(), weights)
        return _write_evaluation_report(
            scores.select(key, "label", F.lit(tuned.l2).alias("l2"), "p"),
            examples,
            version,
        )


def train_forest(
    clicks: DataFrame, catalog: DataFrame, key: str, output: Output
) -> DataFrame:
    """Train a random forest on the click fields (excluding time fields) and any available app attributes."""
    enriched = enrich(clicks, attributes_as_text(apps_from_catalog(catalog)))
    forest = InstallForest.fit(enriched.filter(in_split(TRAIN)), ENRICHED_FIELDS, key)
    with output.commit() as version:
        forest.save(version)
        return _write_evaluation_report(
            forest.predict(enriched.filter(in_split(VALIDATION)), [key, "label"]),
            clicks,
            version,
        )


def _write_evaluation_report(
    predictions: DataFrame, clicks: DataFrame, version: Version
) -> DataFrame:
    saved_predictions = version.write("predictions", predictions)
    validation_metrics = evaluate(
        saved_predictions.withColumn("split", F.lit(VALIDATION)),
        ["split"],
        rounded=True,
    )
    train_counts = compute_install_rates(
        clicks.filter(in_split(TRAIN)), ["split"]
    ).drop("install_rate")
    combined_metrics = with_baseline(
        validation_metrics.unionByName(train_counts, allowMissingColumns=True)
    )
    version.write("metrics", combined_metrics.filter(in_split(VALIDATION)))
    return saved_predictions
