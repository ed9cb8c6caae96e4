"""Train many model variants in shared passes and evaluate each on its own held-out rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from convlab.operators.metrics import evaluate
from convlab.sources.tables import create_empty_dataframe
from convlab.training.blocks import pack_batch, unpack_batch
from convlab.training.descent import run_gradient_descent
from convlab.training.passes import (
    TrainingView,
    select_views,
    group_views_into_passes,
    training_set,
)
from convlab.training.rule import GradientDescent

_SCORES_SCHEMA = "trial int, label int, p double"


@dataclass(frozen=True, eq=False)
class Trial:
    """A model variant that is trained on `view` and evaluated on the rows where `held_out` is true."""

    name: object
    view: TrainingView
    held_out: Column


def run_trials(
    examples: DataFrame,
    trials: Sequence[Trial],
    name_field: pa.Field,
    rule: GradientDescent,
) -> DataFrame:
    """Return one row per trial with its name, `train_rows`, and the held-out `n`, `installs`, `log_loss` and `auc`.

    `examples` is read for training and again for evaluation, so it should be stored or materialized.
    """
    spark = examples.sparkSession
    train_rows = []
    scores = [create_empty_dataframe(spark, _SCORES_SCHEMA)]
    for trial_indices in group_views_into_passes(
        spark, [trial.view for trial in trials]
    ):
        group = [trials[trial_index] for trial_index in trial_indices]
        with training_set(examples, [trial.view for trial in group]) as dataset:
            weights = run_gradient_descent(dataset, rule)
        train_rows += dataset.sizes
        scores.append(_score_held_out_rows(examples, group, trial_indices, weights))

    metrics = evaluate(reduce(DataFrame.unionByName, scores), ["trial"], rounded=True)
    columns = [range(len(trials)), [trial.name for trial in trials], train_rows]
    schema = pa.schema([("trial", pa.int32()), name_field, ("train_rows", pa.int64())])
    return (
        spark.createDataFrame(pa.table(columns, schema=schema))
        .join(metrics, "trial", "left")
        .fillna({"n": 0, "installs": 0})
        .select(name_field.name, "train_rows", "n", "installs", "log_loss", "auc")
    )


def _score_held_out_rows(
    examples: DataFrame,
    trials: Sequence[Trial],
    trial_indices: Sequence[int],
    weights: Sequence[np.ndarray],
) -> DataFrame:
    held_out_examples, layouts = select_views(
        examples, [replace(trial.view, copies=trial.held_out) for trial in trials]
    )
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trial_index, block, vector in zip(
                trial_indices,
                unpack_batch(pack_batch(batch), layouts),
                broadcast_weights.value,
            ):
                is_held_out = block.copies > 0
                yield pa.record_batch(
                    {
                        "trial": np.full(is_held_out.sum(), trial_index, np.int32),
                        "label": block.labels[is_held_out].astype(np.int32),
                        "p": block.probabilities(vector)[is_held_out],
                    }
                )

    return held_out_examples.mapInArrow(score_batches, _SCORES_SCHEMA)
