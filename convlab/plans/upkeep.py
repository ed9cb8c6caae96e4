"""Maintenance jobs for deployed models: retraining, model promotion and score calibration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.functions.logistic import log_loss
from convlab.operators import hashed
from convlab.operators.calibration import calibrate, fit_calibration_curves
from convlab.operators.installs import correct_labels
from convlab.operators.metrics import evaluate, is_valid_score, row_loss
from convlab.operators.sampling import (
    TRAIN_VALIDATION_SPLIT,
    TRAIN,
    VALIDATION,
    Split,
    in_split,
    filter_labelled,
)
from convlab.operators.scoring import score_hashed
from convlab.sources.models import WEIGHTS
from convlab.sources.outputs import Output
from convlab.sources.tables import create_empty_dataframe
from convlab.training.descent import continue_training
from convlab.training.rule import GradientDescent
from convlab.workspace import scratch

SAVED = "saved"
RETRAINED = "retrained"

_REPORT_SCHEMA = "model string, origin string, n bigint, installs bigint, log_loss double, auc double, promoted boolean"
# Treat losses equal to this many decimals as tied, so floating-point summation order cannot trigger a promotion.
_LOSS_DECIMALS = 9


def promote_best_model(
    clicks: DataFrame,
    notices: DataFrame,
    saved_weights: DataFrame,
    output: Output,
    split: Split = TRAIN_VALIDATION_SPLIT,
    optimizer: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Retrain saved models on labels corrected by late install notices, and promote the best saved or retrained model.

    Commits one version with the `retrained` weights, the validation `report` (also returned), and the `weights` of
    the model with the lowest validation loss, which live scoring loads. Ties prefer a saved model, then sort by
    name. If there are no models or either split is empty, returns an empty report and publishes nothing.
    """
    labelled_clicks = split.assign(
        filter_labelled(correct_labels(clicks, notices)), "click_id"
    )
    with scratch(clicks.sparkSession) as persist:
        examples = persist(hashed.encode(labelled_clicks, ["split", "label"]))
        train, validation = (
            examples.filter(in_split(split_name)).drop("split")
            for split_name in (TRAIN, VALIDATION)
        )
        if saved_weights.isEmpty() or train.isEmpty() or validation.isEmpty():
            return create_empty_dataframe(clicks.sparkSession, _REPORT_SCHEMA)

        with output.commit() as version:
            weights = {
                SAVED: saved_weights,
                RETRAINED: version.write(
                    RETRAINED, continue_training(train, saved_weights, rule=optimizer)
                ),
            }
            old_scores, new_scores = (
                score_hashed(validation, df).withColumn("origin", F.lit(origin))
                for origin, df in weights.items()
            )
            results = persist(
                evaluate(
                    old_scores.unionByName(new_scores),
                    ["model", "origin"],
                    rounded=True,
                ).drop("mean_p")
            )
            best = results.orderBy(
                F.round("log_loss", _LOSS_DECIMALS), F.col("origin") != SAVED, "model"
            ).first()
            is_best = F.col("model") == best.model
            version.write(
                WEIGHTS,
                weights[best.origin].filter(is_best).select("model", "idx", "weight"),
            )
            return version.write(
                "report",
                results.withColumn(
                    "promoted", is_best & (F.col("origin") == best.origin)
                ),
            )


def calibrate_scores(scores: DataFrame, output: Output) -> DataFrame:
    """Fit each model's calibration curve on its valid training scores, and return all valid scores with `calibrated_p`.

    The committed version contains these `scores`, the `curves` that `calibration.calibrate` applies to new scores,
    and a `report` of each model's validation log loss before and after calibration.
    """
    valid_scores = scores.filter(is_valid_score())
    with output.commit() as version:
        curves = version.write(
            "curves", fit_calibration_curves(valid_scores.filter(in_split(TRAIN)))
        )
        calibrated = version.write("scores", calibrate(valid_scores, curves))
        validation_by_model = calibrated.filter(in_split(VALIDATION)).groupBy("model")
        loss_before = F.avg(row_loss())
        loss_after = F.avg(log_loss(F.col("calibrated_p"), F.col("label")))
        version.write(
            "report",
            validation_by_model.agg(
                F.count("*").alias("n"),
                loss_before.alias("before"),
                loss_after.alias("after"),
            ),
        )
    return calibrated
