"""Jobs that fetch app metadata and cache it in the catalog, so enrichment never blocks on the app store."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab import files
from convlab.operators.catalog import (
    get_clicked_apps,
    find_due_lookups,
    merge_responses,
)
from convlab.operators.responses import is_ok, parse_responses
from convlab.sources.app_store import (
    RESPONSE_SCHEMA,
    Fetcher,
    FetchPolicy,
    fetch_responses,
)
from convlab.sources.outputs import Output
from convlab.workspace import materialize, scratch_folder


def fetch_apps(
    keys: DataFrame,
    fetcher: Fetcher,
    output: Output,
    policy: FetchPolicy = FetchPolicy(),
    keys_per_commit: int = 100_000,
) -> DataFrame:
    """Fetch each distinct `app_id` in `keys` that has no response in `output`, and return all `responses`.

    Failed requests also count as responses. An interruption loses at most the in-flight `keys_per_commit` requests.
    """
    existing_responses = output.read_all("responses", RESPONSE_SCHEMA)
    pending = materialize(
        get_clicked_apps(keys).join(existing_responses, "app_id", "left_anti")
    )
    num_batches = max(1, math.ceil(pending.count() / keys_per_commit))
    with scratch_folder(output.spark) as staging_dir:
        batched = pending.withColumn(
            "wave", F.pmod(F.xxhash64(F.expr(policy.locality)), num_batches)
        )
        batched.repartition("wave").write.parquet(staging_dir, partitionBy="wave")
        for batch_path in files.matching(output.spark, staging_dir, "wave=*"):
            batch_keys = output.spark.read.schema(pending.schema).parquet(batch_path)
            with output.commit() as version:
                version.write("responses", fetch_responses(batch_keys, fetcher, policy))
    return output.read_all("responses", RESPONSE_SCHEMA)


def upsert_catalog(
    catalog: DataFrame, responses: DataFrame, output: Output
) -> DataFrame:
    """Upsert raw responses into `catalog`, then write and return it. Unusable responses are written to `set_aside`.

    Readers of `output` see the previous version until the new one is committed.
    """
    parsed = materialize(parse_responses(responses))
    rejected = parsed.filter(~is_ok()).select(
        "fetch_id", "app_id", "fetched_at", parsed.status.alias("reason")
    )
    with output.commit() as version:
        version.write("set_aside", rejected)
        return version.write("catalog", merge_responses(catalog, parsed))


def refresh_catalog(
    clicks: DataFrame,
    catalog: DataFrame,
    fetcher: Fetcher,
    output: Output,
    as_of: datetime,
    max_age: timedelta = timedelta(days=30),
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch clicked apps whose catalog entries are missing, incomplete or stale, and upsert the responses.

    Responses are timestamped with `as_of` and stored in a directory named after it. Rerunning with the same
    `as_of` resumes the job; a later `as_of` also retries failed lookups.
    """
    apps_to_fetch = find_due_lookups(
        get_clicked_apps(clicks), catalog, stale_before=as_of - max_age
    )
    responses_output = output.child(f"requests/{as_of:%Y%m%dT%H%M%S}")
    responses = fetch_apps(apps_to_fetch, fetcher, responses_output, policy).select(
        F.xxhash64("app_id").alias("fetch_id"),
        "app_id",
        F.lit(as_of.isoformat()).cast("timestamp_ntz").alias("fetched_at"),
        "body",
    )
    return upsert_catalog(catalog, responses, output)
