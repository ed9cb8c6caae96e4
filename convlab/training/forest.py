"""A random forest over categorical fields, to capture interactions that a linear model cannot express.

Trees cannot split on millions of categories, so each value is target-encoded as its *lift*: the log ratio of its
smoothed install rate to the overall rate. Training clicks use out-of-fold lifts; otherwise a rare value
would leak the click's label.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.hashing import seeded_hash
from convlab.operators.onehot import (
    FEATURE,
    collect_by_field,
    copies,
    explode_features,
    look_up_by_size,
)
from convlab.operators.sampling import is_install
from convlab.sources.outputs import Version
from convlab.training.passes import compute_task_count
from convlab.workspace import materialize

_FOLDS = 5
# Sentinel fold with no clicks, so excluding it gives the lifts over the full training set.
_NO_FOLD = _FOLDS
# Pseudo-count: each value's rate is smoothed as if it had this many extra clicks at the overall rate.
_SMOOTHING_CLICKS = 100


@dataclass(frozen=True)
class InstallForest:
    """A fitted random forest and the per-feature `lifts` table used to target-encode its input."""

    fields: Sequence[str]
    lifts: DataFrame
    trees: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        clicks: DataFrame,
        fields: Sequence[str],
        key: str,
        trees: int = 40,
        depth: int = 6,
        seed: int = 7,
    ) -> Self:
        """Fit the forest on labelled clicks. Rows with the same `key` must be exact duplicates."""
        base_rate = clicks.agg(
            (F.count_if(is_install()) + 1) / (F.count("*") + 2)
        ).first()[0]
        clicks_with_fold = clicks.withColumn(
            "fold", (seeded_hash(key, seed) % _FOLDS).cast("int")
        )
        lifts = materialize(
            explode_features(clicks_with_fold, fields, ["fold", "label"])
            .groupBy(*FEATURE)
            .agg(
                F.array(
                    *(
                        _out_of_fold_lift(fold, base_rate)
                        for fold in range(_NO_FOLD + 1)
                    )
                ).alias("lifts")
            )
        )
        # Add a synthetic example with zero lifts and the base rate as its label, so the training set is never empty.
        prior_example = clicks.sparkSession.range(1).select(
            F.lit(base_rate).alias("label"),
            F.lit(1).alias("copies"),
            array_to_vector(F.array_repeat(F.lit(0.0), len(fields) + 1)).alias(
                "features"
            ),
        )
        examples = _target_encode(
            clicks_with_fold, fields, lifts, [key, "label"]
        ).unionByName(prior_example, allowMissingColumns=True)
        # Count the keys instead of the examples to avoid materializing the examples twice.
        distinct_keys = (
            clicks.select(key, "label")
            .distinct()
            .unionByName(prior_example, allowMissingColumns=True)
        )
        # Bagging samples by row position, so fix the partitioning and sort order to make the forest reproducible.
        sorted_examples = examples.repartition(
            compute_task_count(distinct_keys, trees), key
        ).sortWithinPartitions(key)
        # A regression tree on 0/1 labels predicts install rates, even if only one class is present.
        regressor = RandomForestRegressor(
            weightCol="copies",
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=50,
            seed=seed,
        )
        return cls(fields, lifts, regressor.fit(materialize(sorted_examples)))

    def predict(self, clicks: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return one row per click with `key_columns`, which must identify it, and its install probability `p`."""
        examples = _target_encode(
            clicks.withColumn("fold", F.lit(_NO_FOLD)),
            self.fields,
            self.lifts,
            key_columns,
        )
        return self.trees.transform(examples).select(
            *key_columns, F.col("prediction").alias("p")
        )

    def save(self, version: Version) -> None:
        version.write(
            "lifts", self.lifts.withMetadata("field_no", {"fields": list(self.fields)})
        )
        self.trees.save(version.location("trees"))

    @classmethod
    def load(cls, version: Version) -> Self:
        lifts = version.read("lifts")
        fields = lifts.schema["field_no"].metadata["fields"]
        return cls(
            fields, lifts, RandomForestRegressionModel.load(version.location("trees"))
        )


def _out_of_fold_lift(fold: int, base_rate: float) -> Column:
    is_out_of_fold = F.col("fold") != fold
    expected_installs = (F.count_if(is_out_of_fold) + _SMOOTHING_CLICKS) * base_rate
    return F.log(
        (F.count_if(is_out_of_fold & is_install()) + _SMOOTHING_CLICKS * base_rate)
        / expected_installs
    )


def _target_encode(
    clicks: DataFrame,
    fields: Sequence[str],
    lifts: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Encode each field as its lift (0 if unseen) and append the sum, so the trees can split on the additive effect."""
    grouped = (
        look_up_by_size(clicks, fields, lifts, "lifts", [*key_columns, "fold"])
        .withColumn("lift", F.coalesce(F.col("lifts")[F.col("fold")], F.lit(0.0)))
        .groupBy(*key_columns)
        .agg(
            copies(fields).alias("copies"),
            collect_by_field("lift", fields).alias("lifts"),
        )
    )
    total_lift = F.aggregate("lifts", F.lit(0.0), lambda acc, lift: acc + lift)
    return grouped.select(
        *key_columns,
        "copies",
        array_to_vector(F.array_append("lifts", total_lift)).alias("features")
    )
