"""App attribute queries: parsing app store responses, enriching clicks and maintaining the catalog."""

from pyspark.sql import DataFrame, SparkSession

from convlab.operators import enrichment
from convlab.operators.responses import parse_responses
from convlab.operators.sampling import filter_labelled
from convlab.plans.apps import upsert_catalog
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_clicks
from convlab.schema import ATTRIBUTE_COLUMNS
from convlab.sources.outputs import fresh_output
from convlab.sources.tables import read_table


def parse_lookup_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each app store response into seven typed attributes or a failure reason."""
    return parse_responses(
        read_table(spark, data_dir, "app_lookups").select("fetch_id", "app_id", "body")
    )


PARSE_LOOKUP_JSON_SQL = f"SELECT * EXCLUDE (fetched_at) FROM {sql.RESPONSES}"


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each click with the status and attributes from its app's latest response."""
    apps = enrichment.apps_from_responses(read_table(spark, data_dir, "app_lookups"))
    enriched = enrichment.enrich(read_clicks(spark, data_dir), apps)
    return enriched.select("click_id", "app_id", "status", *ATTRIBUTE_COLUMNS)


ENRICH_LOOKUP_SQL = f"""
SELECT click_id, app_id, coalesce(status, 'no_response') AS status, {sql.ATTRIBUTES}
FROM ad_clicks LEFT JOIN {sql.LATEST_RESPONSES} USING (app_id)
"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage by lookup status, showing the data loss and install rate bias from dropping failed lookups."""
    apps = enrichment.apps_from_responses(read_table(spark, data_dir, "app_lookups"))
    return enrichment.coverage(filter_labelled(read_clicks(spark, data_dir)), apps)


LOOKUP_COVERAGE_SQL = f"""
SELECT coalesce(status, 'no_response') AS status, count(DISTINCT app_id) AS apps, {sql.INSTALL_RATE_AGGREGATES},
    count(*) / sum(count(*)) OVER () AS click_share
FROM ad_clicks LEFT JOIN {sql.LATEST_RESPONSES} USING (app_id) WHERE label IN (0, 1) GROUP BY 1
"""


def install_rate_by_app_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install rate per value of each catalog attribute, to guide feature selection."""
    apps = enrichment.apps_from_catalog(read_table(spark, data_dir, "app_catalog"))
    return enrichment.rates_by_attribute(
        filter_labelled(read_clicks(spark, data_dir)), apps
    )


INSTALL_RATE_BY_APP_ATTRIBUTE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS attribute, coalesce({column}::TEXT, '') AS attribute_value, {sql.INSTALL_RATE_AGGREGATES}
    FROM ad_clicks LEFT JOIN app_catalog USING (app_id) WHERE label IN (0, 1) GROUP BY attribute_value"""
    for column in ATTRIBUTE_COLUMNS
)


def app_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest complete responses into the catalog, then write and return it with each app's merge outcome."""
    catalog = read_table(spark, data_dir, "app_catalog")
    responses = read_table(spark, data_dir, "app_lookups")
    return upsert_catalog(catalog, responses, fresh_output(spark, "catalog"))


APP_CATALOG_UPSERT_SQL = f"""
WITH fresh AS (SELECT * FROM {sql.RESPONSES} WHERE status = 'ok' QUALIFY {sql.IS_LATEST_RESPONSE}),
taken AS (
    SELECT app_id, {sql.ATTRIBUTES}, fetched_at AS updated_at, if(was IS NULL, 'inserted', 'updated') AS outcome
    FROM fresh LEFT JOIN (SELECT app_id, updated_at AS was FROM app_catalog) USING (app_id)
    WHERE was IS NULL OR was < fetched_at)
SELECT * FROM taken UNION ALL SELECT *, 'kept' FROM app_catalog ANTI JOIN taken USING (app_id)
"""
