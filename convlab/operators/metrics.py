"""Log loss and AUC for scored rows, each with a predicted probability `p` and a `label`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlab.functions.logistic import log_loss
from convlab.operators.joins import salted_join
from convlab.operators.running import top_k_per_group
from convlab.operators.sampling import TRAIN, in_split, is_install

# Scores computed by this library are compared at this precision, so that the floating-point summation
# order of a margin cannot break a tie.
SCORE_DECIMALS = 12

# Each band covers 2^20 scores, or 2^20 bands of the previous level.
_BAND_BITS = 20
# With this many bands per unit of ln(p), each band contains at most 2^21 distinct doubles.
_FINEST_LOG_BANDS = 2.0**32
# Sentinel for ln(0); the smallest positive double has a logarithm of about -744.4.
_LOG_ZERO_SENTINEL = -746.0


def is_valid_score() -> Column:
    """Return whether a logged score has a binary label and `p` in [0, 1]. NaN fails, as Spark sorts it above 1."""
    return F.col("label").isin(0, 1) & F.col("p").between(0.0, 1.0)


def row_loss() -> Column:
    """Return the log loss of a valid row."""
    return log_loss(F.col("p"), F.col("label"))


def loss_summary(scores: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Compute `n`, `installs`, `mean_p` and `log_loss` per group. Also supports streaming DataFrames."""
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if(is_install()).alias("installs"),
        F.avg("p").alias("mean_p"),
        F.avg(row_loss()).alias("log_loss"),
    )


def evaluate(
    scores: DataFrame, group_cols: Sequence[str], rounded: bool = False
) -> DataFrame:
    """Compute `loss_summary` metrics and exact `auc` in one pass; `rounded` compares scores at `SCORE_DECIMALS`."""
    score = (
        F.rint(F.col("p") * 10**SCORE_DECIMALS).cast("bigint")
        if rounded
        else F.col("p")
    )
    score_counts = scores.groupBy(*group_cols, score.alias("score")).agg(
        F.count("*").alias("n"),
        F.count_if(is_install()).alias("installs"),
        F.sum("p").alias("p_sum"),
        F.sum(row_loss()).alias("loss_sum"),
    )
    if rounded:
        aggregated = _aggregate_auc(
            score_counts, group_cols, [F.shiftright("score", _BAND_BITS)]
        )
    else:
        aggregated = auc_from_score_counts(score_counts, group_cols)
    return aggregated.select(
        *group_cols,
        "n",
        "installs",
        (F.col("p_sum") / F.col("n")).alias("mean_p"),
        (F.col("loss_sum") / F.col("n")).alias("log_loss"),
        "auc",
    )


def evaluate_by_field(scores: DataFrame, clicks: DataFrame, field: str) -> DataFrame:
    """Run `evaluate` per model and value of a click field. Null values and unmatched clicks are grouped under ''."""
    field_values = clicks.select("click_id", field).dropDuplicates(["click_id"])
    return evaluate(
        salted_join(scores, field_values, ["click_id"], "left").fillna({field: ""}),
        ["model", field],
    )


def auc_from_score_counts(
    score_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `auc` from one row of `n` and `installs` per group and distinct `score` in [0, 1].

    All other columns are summed. Bands have equal width on a log scale, matching the spacing of doubles,
    so scores that cluster near 0 or anywhere else cannot produce an oversized band.
    """
    finest_band = F.floor(
        F.coalesce(F.log("score"), F.lit(_LOG_ZERO_SENTINEL)) * _FINEST_LOG_BANDS
    )
    return _aggregate_auc(
        score_counts, group_cols, [finest_band, F.shiftright("score", _BAND_BITS)]
    )


def auc_from_concordant_pairs(concordant_pairs: Column) -> Column:
    """Divide `concordant_pairs` by the number of (install, non-install) pairs; return null if there are none.

    The pair count is computed as a double because it can overflow a bigint.
    """
    return F.try_divide(
        concordant_pairs,
        F.col("installs").cast("double") * (F.col("n") - F.col("installs")),
    )


def _aggregate_auc(
    score_counts: DataFrame, group_cols: Sequence[str], bands: Sequence[Column]
) -> DataFrame:
    """Compute AUC by counting concordant pairs while merging adjacent scores into progressively wider `bands`.

    Each partial aggregate holds a score range's row count, installs and concordant pairs (`wins`). On merging,
    each install also forms a concordant pair with every non-install in a lower range. Each step merges at most
    a few million partial aggregates per window partition, regardless of group size. The band number becomes
    the `score` for the next step.
    """
    non_installs = F.col("n") - F.col("installs")

    def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("score")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        non_installs_below = F.coalesce(
            F.sum(non_installs).over(preceding_window), F.lit(0)
        ).cast("double")
        sum_exprs = (
            F.sum(name).alias(name)
            for name in partials.columns
            if name not in (*keys, "score")
        )
        return (
            partials.withColumn(
                "wins", F.col("wins") + F.col("installs") * non_installs_below
            )
            .groupBy(*keys)
            .agg(*sum_exprs)
        )

    partials = score_counts.withColumn("wins", F.col("installs") / 2 * non_installs)
    for band in bands:
        partials = merge_partials(
            partials.withColumn("band", band), [*group_cols, "band"]
        ).withColumnRenamed("band", "score")
    return (
        merge_partials(partials, group_cols)
        .withColumn("auc", auc_from_concordant_pairs(F.col("wins")))
        .drop("wins")
    )


def with_baseline(
    split_metrics: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `train_rate` and `baseline_log_loss`, given one row of `n` and `installs` per `split`.

    The baseline always predicts the install rate of its group's train split, and is null if there is none.
    """
    install_rate = F.col("installs") / F.col("n")
    with_train_rate = (
        split_metrics.groupBy(*group_cols)
        .agg(
            F.max(F.when(in_split(TRAIN), install_rate)).alias("train_rate"),
            F.collect_list(F.struct(*split_metrics.columns)).alias("splits"),
        )
        .select(F.inline("splits"), "train_rate")
    )
    install_loss, non_install_loss = (
        log_loss(F.col("train_rate"), F.lit(label)) for label in (1, 0)
    )
    return with_train_rate.withColumn(
        "baseline_log_loss",
        install_rate * install_loss + (1 - install_rate) * non_install_loss,
    )


def top_installs(
    scores: DataFrame, group_cols: Sequence[str], key_col: str, k: int = 5
) -> DataFrame:
    """Return the `k` actual installs with the highest `p` per group, breaking ties by ascending `key_col`."""
    return top_k_per_group(
        scores.filter(is_install()), group_cols, [F.desc("p"), key_col], k
    )


def paired_losses(scores: DataFrame) -> DataFrame:
    """Compute log loss for each model pair on the clicks both scored, using each model's latest score.

    Clicks are first aggregated by the set of models that scored them, so pairs are generated once per
    model set rather than once per click.
    """
    latest_losses = (
        scores.filter(F.col("click_id").isNotNull())
        .groupBy("click_id", "model")
        .agg(F.max_by(row_loss(), F.struct("scored_at", "score_id")).alias("loss"))
    )
    entries = F.sort_array(F.collect_list(F.struct("model", "loss"))).alias("entries")
    model_sets = (
        latest_losses.groupBy("click_id")
        .agg(entries)
        .filter(F.size("entries") > 1)
        .select(F.col("entries.model").alias("models"), F.inline("entries"))
        .groupBy("models", "model")
        .agg(F.count("*").alias("n"), F.sum("loss").alias("loss"))
        .groupBy("models", "n")
        .agg(entries)
    )
    model_pairs = model_sets.select(
        "n", "entries", F.posexplode("entries").alias("position", "a")
    ).select(
        "n",
        "a",
        F.explode(F.slice("entries", F.col("position") + 2, F.size("entries"))).alias(
            "b"
        ),
    )
    return model_pairs.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.sum("n").alias("n"),
        (F.sum("a.loss") / F.sum("n")).alias("log_loss_a"),
        (F.sum("b.loss") / F.sum("n")).alias("log_loss_b"),
    )
