"""Streaming jobs that maintain small aggregate tables. Each version is a full snapshot: use `read_latest`.

State is one row per hour, or per model and day, and does not grow with traffic volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convlab.functions.text import parse_log_time
from convlab.operators.lines import parse_clicks
from convlab.operators.metrics import is_valid_score, loss_summary
from convlab.operators.sampling import compute_install_rates
from convlab.sources.outputs import Output, Version
from convlab.streaming.runner import start_versioned_sink


def start_hourly_rates(
    lines: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_rates`: the install rate of valid raw lines, grouped by click hour."""
    hour = F.concat(F.substring_index("click_time", ":", 1), F.lit(":00:00")).cast(
        "timestamp_ntz"
    )
    hour_start = F.when(parse_log_time(F.col("click_time")).isNotNull(), hour).alias(
        "hour_start"
    )

    def write_batch(rates: DataFrame, version: Version) -> None:
        version.write("hourly_rates", rates.filter(F.col("hour_start").isNotNull()))

    return start_versioned_sink(
        compute_install_rates(parse_clicks(lines), [hour_start]),
        output,
        write_batch,
        interval,
        "complete",
    )


def start_loss_monitor(
    scores: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_losses`: mean prediction and log loss per model, split and scoring date."""
    score_date = F.col("scored_at").cast("date").alias("score_date")
    daily_losses = loss_summary(
        scores.filter(is_valid_score()), ["model", "split", score_date]
    )

    def write_batch(losses: DataFrame, version: Version) -> None:
        version.write("daily_losses", losses)

    return start_versioned_sink(daily_losses, output, write_batch, interval, "complete")
