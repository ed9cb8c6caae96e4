import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F
from convlab.operators.onehot import build_vocabulary
from convlab.operators.sampling import filter_labelled
from convlab.schema import HASH_WIDTH
from convlab.sources.tables import read_table
from convlab.training import descent
from convlab.training.blocks import residual
from convlab.training.experiments import cross_validate
from convlab.training.passes import WEIGHT_LIMIT_SETTING, TrainingView, training_set
from convlab.training.rule import GradientDescent
from tests import brute_force
from tests.builders import collect_sorted_tuples

FEATURES = [[0, 2], [0], [1, 2], [1], [0, 2, 2], [1]]
LABELS = [1, 0, 0, 0, 1, 0]


def examples(spark, features=FEATURES, labels=LABELS):
    return spark.createDataFrame(
        list(zip(labels, features)), "label int, features array<int>"
    )


def collect_weights(weights_df):
    return dict(weights_df.select("idx", "weight").collect())


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        (1, {-1: 0.602273755, 0: -0.032195956, 1: -0.365529289, 2: 0.012627614}),
        (50, {-1: -0.610235135, 0: 0.221389127, 1: -1.831611509, 2: 1.106661112}),
    ],
)
def test_fit_matches_known_weights(spark, steps, expected):
    fitted = descent.fit(examples(spark), TrainingView(width=8), GradientDescent(steps))
    assert collect_weights(fitted) == pytest.approx(expected, abs=1e-9)


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_update_rule_and_early_stopping_match_mllib(spark, output):
    points = [
        LabeledPoint(label, np.bincount(row, minlength=3))
        for row, label in zip(FEATURES, LABELS)
    ]
    expected = LogisticRegressionWithSGD.train(
        spark.sparkContext.parallelize(points, 1),
        50,
        step=2.0,
        regParam=0.01,
        intercept=True,
        convergenceTol=0.05,
    )
    fitted = descent.fit_with_early_stopping(
        examples(spark),
        output,
        TrainingView(width=3),
        GradientDescent(50, 2.0, 0.01),
        tolerance=0.05,
    )
    assert fitted.first().steps_run < 50
    assert collect_weights(fitted) == pytest.approx(
        {-1: expected.intercept, **dict(enumerate(expected.weights))}
    )


@pytest.mark.parametrize("limit", [10**6, 10], ids=["broadcast", "sharded"])
def test_sample_weights_omitted_features_and_empty_rows_match_dense_reference(
    spark, configure, limit
):
    configure(WEIGHT_LIMIT_SETTING, limit)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(2)
    features = [
        rng.choice([0, 5, 69_999, *range(300, 600)], rng.integers(6)).tolist()
        for _ in range(200)
    ]
    labels = rng.integers(2, size=200).tolist()
    view = TrainingView(
        width=70_000,
        copies=F.size("features") % 3 + F.col("label"),
        omit=F.get("features", 1),
    )
    fitted = collect_weights(
        descent.fit(
            examples(spark, features, labels), view, GradientDescent(7, 2.0, 0.01)
        )
    )

    rows = [
        (row[:1] + row[2:], y)
        for row, y in zip(features, labels)
        for _ in range(len(row) % 3 + y)
    ]
    expected, _ = brute_force.gradient_descent(
        *zip(*rows), steps=7, step_size=2.0, l2=0.01
    )
    assert fitted == pytest.approx(dict.fromkeys(fitted, 0.0) | expected, abs=1e-12)


def test_sharded_fit_on_empty_input_returns_only_intercept(spark, configure):
    configure(WEIGHT_LIMIT_SETTING, 1)
    optimizer = GradientDescent(2, l2=0.1)
    assert collect_weights(
        descent.fit(examples(spark, [], []), TrainingView(width=8), optimizer)
    ) == pytest.approx({-1: optimizer.shrinkage()})


def test_models_exceeding_broadcast_limit_are_trained_in_batches(
    spark, awkward_dir, configure
):
    clicks = filter_labelled(read_table(spark, awkward_dir, "ad_clicks"))
    unbatched = collect_sorted_tuples(
        cross_validate(clicks, "click_id", folds=3, rule=GradientDescent(2))
    )
    configure(WEIGHT_LIMIT_SETTING, 2 * HASH_WIDTH)
    np.testing.assert_allclose(
        collect_sorted_tuples(
            cross_validate(clicks, "click_id", folds=3, rule=GradientDescent(2))
        ),
        unbatched,
    )


def test_training_pass_recomputes_evicted_blocks(spark):
    weights = [np.linspace(-1, 1, 4)]
    with training_set(examples(spark), [TrainingView(width=3)]) as data:
        expected = data.sums(weights, residual)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        np.testing.assert_allclose(data.sums(weights, residual), expected)


def test_fit_unpersists_cached_rdds(spark):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    descent.fit(examples(spark), TrainingView(width=3), GradientDescent(1))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count


def test_interrupted_training_resumes_from_last_checkpoint(spark, output, monkeypatch):
    attempted_steps, original_step = [], descent.step

    def fail_on_eighth_call(data, weights, optimizer, t):
        attempted_steps.append(t)
        if len(attempted_steps) == 8:
            raise InterruptedError
        return original_step(data, weights, optimizer, t)

    def run_training():
        return descent.fit_with_early_stopping(
            examples(spark),
            output,
            TrainingView(width=3),
            GradientDescent(10),
            save_every=3,
        )

    monkeypatch.setattr(descent, "step", fail_on_eighth_call)
    with pytest.raises(InterruptedError):
        run_training()
    expected, _ = brute_force.gradient_descent(FEATURES, LABELS, steps=10)
    assert collect_weights(run_training()) == pytest.approx(expected)
    assert collect_weights(run_training()) == pytest.approx(expected)
    assert attempted_steps == [*range(1, 9), 7, 8, 9, 10]
