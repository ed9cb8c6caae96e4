"""Logistic regression trained with full-batch gradient descent."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.schema import INTERCEPT_INDEX
from convlab.sources.outputs import Output
from convlab.training.blocks import loss, residual
from convlab.training.passes import (
    TrainingSet,
    TrainingView,
    group_views_into_passes,
    table_to_vectors,
    training_set,
    get_broadcast_weight_limit,
)
from convlab.training.rule import GradientDescent, initial_weights
from convlab.training.sharded import fit_sharded

# A broadcast model is collected to the driver at every step, so shard a single model well below the limit.
_BROADCAST_SHARE = 0.25


def step(
    data: TrainingSet, weights: Sequence[np.ndarray], rule: GradientDescent, t: int
) -> list[np.ndarray]:
    """Run gradient descent step `t` for every model in the training set in a single pass."""
    sums = data.sums(weights, residual)
    return [
        rule.update(model_weights, gradient, n, t)
        for model_weights, (gradient,), n in zip(weights, sums, data.sizes)
    ]


def run_gradient_descent(
    data: TrainingSet, rule: GradientDescent, start: Sequence[np.ndarray] | None = None
) -> list[np.ndarray]:
    """Run all steps and return the final weights of every model in the training set."""
    weights = list(start or [initial_weights(width) for width in data.widths])
    for t in range(1, rule.steps + 1):
        weights = step(data, weights, rule, t)
    return weights


def needs_sharding(spark: SparkSession, view: TrainingView) -> bool:
    """Return whether `fit` shards this model's weights across the executors."""
    return view.width > _BROADCAST_SHARE * get_broadcast_weight_limit(spark)


def fit(
    examples: DataFrame,
    view: TrainingView = TrainingView(),
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Fit a model and return (`idx` bigint, `weight`) for the intercept and every observed feature.

    A model wider than a quarter of `convlab.training.broadcastWeights` is trained in shards, with the same result.
    """
    if needs_sharding(examples.sparkSession, view):
        return fit_sharded(examples, view, rule)
    with training_set(examples, [view]) as data:
        return data.weights_table(0, run_gradient_descent(data, rule)[0]).withColumn(
            "idx", F.col("idx").cast("bigint")
        )


def fit_with_early_stopping(
    examples: DataFrame,
    checkpoints: Output,
    view: TrainingView = TrainingView(),
    rule: GradientDescent = GradientDescent(steps=500),
    tolerance: float = 0.001,
    save_every: int = 50,
) -> DataFrame:
    """Like `fit`, but stop once the relative change in the weights is below `tolerance`, from step 2 onward.

    Weights and `steps_run` are saved to `checkpoints` every `save_every` steps. A later call with the same
    `checkpoints` resumes from the latest checkpoint, or returns the saved result if training has finished.
    """
    weights, t = initial_weights(view.width), 0
    if checkpoint := checkpoints.latest():
        weights_df = checkpoint.read("weights")
        if weights_df.first().finished:
            return weights_df.drop("finished")
        (weights,), t = (
            table_to_vectors(weights_df, view.width, "weight"),
            checkpoint.number,
        )

    with training_set(examples, [view]) as data:
        while True:
            t += 1
            previous_weights, (weights,) = weights, step(data, [weights], rule, t)
            converged = np.linalg.norm(weights - previous_weights) < tolerance * max(
                1.0, np.linalg.norm(weights)
            )
            finished = bool(t > 1 and converged) or t >= rule.steps
            if finished or t % save_every == 0:
                state_columns = {"steps_run": F.lit(t), "finished": F.lit(finished)}
                with checkpoints.commit(t) as version:
                    weights_df = version.write(
                        "weights",
                        data.weights_table(0, weights).withColumns(state_columns),
                    )
            if finished:
                return weights_df.drop("finished")


def continue_training(
    examples: DataFrame,
    saved_weights: DataFrame,
    view: TrainingView = TrainingView(),
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Warm-start training for every model in `saved_weights` (`model`, `idx`, `weight`).

    Saved weights that no example uses are retained, with only L2 weight decay applied.
    """
    in_range_weights = saved_weights.filter(
        F.col("idx").between(INTERCEPT_INDEX, view.width - 1)
    )
    model_names = sorted(
        row.model for row in saved_weights.select("model").distinct().collect()
    )
    weight_tables = [saved_weights.select("model", "idx", "weight").limit(0)]
    for indices in group_views_into_passes(
        examples.sparkSession, [view] * len(model_names)
    ):
        group = [model_names[index] for index in indices]
        start = [
            table_to_vectors(
                in_range_weights.filter(in_range_weights.model == name),
                view.width,
                "weight",
            )[0]
            for name in group
        ]
        with training_set(examples, [view] * len(group)) as data:
            for index, (name, weights) in enumerate(
                zip(group, run_gradient_descent(data, rule, start))
            ):
                weight_tables.append(
                    data.weights_table(index, weights).withColumn("model", F.lit(name))
                )
    trained_weights = reduce(DataFrame.unionByName, weight_tables)
    unused_weights = saved_weights.join(trained_weights, ["model", "idx"], "left_anti")
    decayed_weights = unused_weights.select(
        "model", "idx", (F.col("weight") * rule.shrinkage()).alias("weight")
    )
    return trained_weights.unionByName(decayed_weights)


def compute_loss_history(
    examples: DataFrame,
    rules: Sequence[GradientDescent],
    view: TrainingView = TrainingView(),
) -> DataFrame:
    """Return the training `log_loss` for each rule's `step_size` after `t` = 0, 1, ... steps.

    Each pass computes both the current loss and the gradient for the next step.
    """
    history = []
    with training_set(examples, [view] * len(rules)) as data:
        n = data.sizes[0]
        weights = [initial_weights(view.width) for _ in rules]
        for t in range(max(rule.steps for rule in rules) + 1):
            sums = data.sums(weights, residual, loss)
            for index, (rule, (gradient, losses)) in enumerate(zip(rules, sums)):
                if t <= rule.steps:
                    history.append(
                        {
                            "step_size": rule.step_size,
                            "t": t,
                            "log_loss": losses[0] / n if n else None,
                        }
                    )
                weights[index] = rule.update(weights[index], gradient, n, t + 1)
    schema = pa.schema(
        {"step_size": pa.float64(), "t": pa.int32(), "log_loss": pa.float64()}
    )
    return examples.sparkSession.createDataFrame(pa.Table.from_pylist(history, schema))
