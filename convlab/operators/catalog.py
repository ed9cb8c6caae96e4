"""App catalog maintenance: find apps that need an app store lookup and upsert the responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.operators.enrichment import UNKNOWN
from convlab.operators.responses import (
    INCOMPLETE,
    is_complete,
    is_ok,
    get_latest_responses,
)
from convlab.schema import ATTRIBUTE_COLUMNS

STALE = "stale"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def get_clicked_apps(clicks: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty `app_id` values. Also supports streaming DataFrames."""
    return clicks.select("app_id").filter(F.col("app_id") != "").distinct()


def find_due_lookups(
    app_ids: DataFrame, catalog: DataFrame, stale_before: datetime | None = None
) -> DataFrame:
    """Filter the distinct `app_ids` to those that need a lookup, adding a `reason`: unknown, incomplete or stale."""
    reason = F.when(F.col("updated_at").isNull(), UNKNOWN).when(
        ~is_complete(), INCOMPLETE
    )
    if stale_before is not None:
        cutoff = F.lit(stale_before.isoformat()).cast("timestamp_ntz")
        reason = reason.when(F.col("updated_at") < cutoff, STALE)
    candidates = app_ids.join(catalog, "app_id", "left").select(
        "app_id", reason.alias("reason")
    )
    return candidates.filter(F.col("reason").isNotNull())


def merge_responses(catalog: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Upsert each app's latest complete response into the catalog and add the merge `outcome` for each app.

    A row is updated only by a strictly newer response, so the merge is idempotent.
    Failed lookups never overwrite existing data.
    """
    existing = catalog.select(
        "app_id", F.struct(*ATTRIBUTE_COLUMNS, "updated_at").alias("on_file")
    )
    incoming = get_latest_responses(parsed_responses.filter(is_ok())).select(
        "app_id",
        F.struct(*ATTRIBUTE_COLUMNS, F.col("fetched_at").alias("updated_at")).alias(
            "fresh"
        ),
    )
    outcome = (
        F.when(F.col("on_file").isNull(), INSERTED)
        .when(F.col("on_file.updated_at") < F.col("fresh.updated_at"), UPDATED)
        .otherwise(KEPT)
    )
    merged_record = F.when(outcome == KEPT, F.col("on_file")).otherwise(F.col("fresh"))
    return (
        existing.join(incoming, "app_id", "full")
        .select("app_id", merged_record.alias("chosen"), outcome.alias("outcome"))
        .select("app_id", "chosen.*", "outcome")
    )
