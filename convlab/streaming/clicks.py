"""Streaming jobs that append raw lines, clicks and install notices to tables. Read them with `read_all`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convlab.operators.catalog import find_due_lookups
from convlab.operators.enrichment import UNKNOWN, apps_from_catalog, enrich
from convlab.operators.installs import is_unconverted
from convlab.operators.responses import is_ok
from convlab.plans.ingest import write_clicks
from convlab.sources.outputs import Output, Version
from convlab.streaming.runner import deduplicate_stream, start_versioned_sink
from convlab.workspace import cached

_NOTICE_SALTS = 1024


def start_ingest(
    lines: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Validate and parse raw lines into `clicks` and `rejected`."""

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        with cached(batch_df):
            write_clicks(batch_df, version)

    return start_versioned_sink(lines, output, write_batch, interval)


def start_enrichment(
    clicks: DataFrame, catalog: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Append clicks whose app has a complete catalog entry to `enriched`, and the rest to `set_aside`."""

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        with cached(
            enrich(batch_df, apps_from_catalog(catalog), absent=UNKNOWN)
        ) as joined_df:
            version.write("enriched", joined_df.filter(is_ok()).drop("status"))
            version.write(
                "set_aside",
                joined_df.filter(~is_ok()).select(*batch_df.columns, "status"),
            )

    return start_versioned_sink(clicks, output, write_batch, interval)


def start_lookup_queue(
    clicks: DataFrame, catalog: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Append each app with a missing or incomplete catalog entry to `queue` when its first click arrives."""
    new_apps = deduplicate_stream(
        clicks.select("app_id").filter(F.col("app_id") != ""), ["app_id"]
    )

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        version.write("queue", find_due_lookups(batch_df, catalog))

    return start_versioned_sink(new_apps, output, write_batch, interval)


def start_label_corrections(
    clicks: DataFrame, notices: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Append to `corrections` each distinct install notice whose click is not labelled as an install.

    Either side of the join can arrive arbitrarily late, so both are kept in state, pruned to the output
    columns. Notices are salted to handle skew, and each click is replicated only to the salts its notices
    use. This spreads hot keys across partitions, while the many clicks without notices are stored once.
    """
    unconverted_clicks = clicks.filter(is_unconverted()).select(
        "click_id", "app_id", F.col("label").alias("old_label")
    )
    installs = notices.select("click_id", "installed_at").dropna()
    salted_installs = installs.withColumn(
        "salt", F.pmod(F.xxhash64("installed_at"), _NOTICE_SALTS)
    )
    salted_keys = deduplicate_stream(
        salted_installs.select("click_id", "salt"), ["click_id", "salt"]
    )
    salted_clicks = salted_keys.join(
        deduplicate_stream(unconverted_clicks, ["click_id"]), "click_id"
    )
    corrections = (
        deduplicate_stream(salted_installs, installs.columns)
        .join(salted_clicks, ["click_id", "salt"])
        .drop("salt")
    )
    return start_versioned_sink(
        corrections,
        output,
        lambda batch_df, version: version.write("corrections", batch_df),
        interval,
    )
