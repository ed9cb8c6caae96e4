"""Streaming scoring and training for the hashed model. Online training publishes models for live scoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convlab.operators import hashed
from convlab.operators.sampling import filter_labelled
from convlab.operators.scoring import score_hashed
from convlab.schema import LEAK_FREE_FIELDS
from convlab.sources.models import WEIGHTS, named
from convlab.sources.outputs import Output, Version
from convlab.sources.tables import ensure_min_partitions
from convlab.streaming.runner import deduplicate_stream, start_versioned_sink
from convlab.training.online import partial_fit


def _start_scoring_stream(
    clicks: DataFrame,
    score_batch: Callable[[DataFrame], DataFrame],
    output: Output,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, version: Version) -> None:
        version.write("scores", score_batch(batch_df).drop("margin"))

    # Hash the features first to reduce the row size before deduplication.
    new_clicks = deduplicate_stream(hashed.encode(clicks, ["click_id"]), ["click_id"])
    return start_versioned_sink(new_clicks, output, write_batch, interval)


def start_scoring(
    clicks: DataFrame, weights: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Append each model's predicted probability for each click to `scores`, ignoring redelivered clicks."""
    return _start_scoring_stream(
        clicks, lambda examples: score_hashed(examples, weights), output, interval
    )


def start_live_scoring(
    clicks: DataFrame, published: Output, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Like `start_scoring`, but each batch uses the latest version of `published` and records its number.

    Model updates are atomic and do not require restarting the stream.
    """
    if published.latest() is None:
        raise FileNotFoundError(
            f"publish a model to {published.root} before scoring with it"
        )

    def score_batch(examples: DataFrame) -> DataFrame:
        latest = published.latest()
        return score_hashed(examples, latest.read(WEIGHTS)).withColumn(
            "model_version", F.lit(latest.number)
        )

    return _start_scoring_stream(clicks, score_batch, output, interval)


def start_online_training(
    clicks: DataFrame, output: Output, interval: str | None = None, name: str = "online"
) -> StreamingQuery:
    """Update the model with each batch of labelled clicks and publish it as a new version of `weights`."""

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        previous_weights = (
            output.version(version.number - 1).read(WEIGHTS) if version.number else None
        )
        examples = hashed.encode(ensure_min_partitions(batch_df), ["label"])
        version.write(WEIGHTS, named(partial_fit(examples, previous_weights), name))

    return start_versioned_sink(
        filter_labelled(clicks).select("label", *LEAK_FREE_FIELDS),
        output,
        write_batch,
        interval,
    )
