"""Feature hashing queries: tokenization, bucket assignment and collision analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.functions.hashing import named_tokens, positional_tokens
from convlab.operators import hashed
from convlab.operators.enrichment import apps_from_catalog, with_attribute_fields
from convlab.operators.fields import find_ascii_collisions
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_clicks, read_repartitioned_clicks
from convlab.schema import CLICK_FIELDS, ENRICHED_FIELDS, HASH_WIDTH, LEAK_FREE_FIELDS
from convlab.sources.tables import read_table

COMPARED_WIDTHS = (2**10, 2**15, 2**20)

_NUMBERED_TOKENS = f"""(
    SELECT click_id, tokens, unnest(range(23))::INT AS token_no, unnest(tokens) AS token
    FROM (SELECT click_id, {sql.tokens()} AS tokens FROM ad_clicks))"""


def feature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position-prefixed ASCII token for each field that does not leak the label."""
    tokens = F.posexplode(positional_tokens(LEAK_FREE_FIELDS)).alias(
        "token_no", "token"
    )
    return read_repartitioned_clicks(spark, data_dir).select("click_id", tokens)


FEATURE_TOKENS_SQL = f"SELECT click_id, token_no, token FROM {_NUMBERED_TOKENS}"


def ascii_strip_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values changed by stripping non-ASCII characters and count how many values collide."""
    return find_ascii_collisions(read_clicks(spark, data_dir), CLICK_FIELDS)


ASCII_STRIP_MERGES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY field_no, stripped) AS merged_values
FROM (
    SELECT field_no, field_value, {sql.stripped("field_value")} AS stripped, count(*) AS n
    FROM {sql.feature_pairs("ad_clicks")} GROUP BY ALL)
QUALIFY stripped <> field_value
"""


def ambiguous_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that two fields share because the prefix has no separator; these collide at any hash width."""
    return hashed.find_ambiguous_tokens(
        read_repartitioned_clicks(spark, data_dir), LEAK_FREE_FIELDS
    )


AMBIGUOUS_TOKENS_SQL = f"""
WITH sources AS (
    SELECT token, token_no, count(*) AS n, count(*) FILTER (len([t FOR t IN tokens IF t = token]) > 1) AS twice
    FROM {_NUMBERED_TOKENS} GROUP BY token, token_no)
SELECT token, low.token_no AS low_no, high.token_no AS high_no, low.n AS low_rows, high.n AS high_rows,
    low.twice AS both_rows
FROM sources AS low JOIN sources AS high USING (token) WHERE low.token_no < high.token_no
"""


def hash_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token to its bucket at the default width and at a non-power-of-two width."""
    tokens = positional_tokens(LEAK_FREE_FIELDS)
    return hashed.token_buckets(
        read_repartitioned_clicks(spark, data_dir), tokens, [HASH_WIDTH, 1000]
    )


HASH_MAPPING_SQL = f"""
SELECT token, ({sql.md5_low_bits("token")} % 32768)::INT AS idx_32768,
    list_reduce([('0x' || digit)::INT FOR digit IN string_split(md5(token), '')],
        lambda so_far, digit: (so_far * 16 + digit) % 1000) AS idx_1000,
    count(*) AS n
FROM (SELECT unnest(list_distinct({sql.tokens()})) AS token FROM ad_clicks) GROUP BY token
"""


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions at several widths to help choose the number of buckets."""
    tokens = positional_tokens(LEAK_FREE_FIELDS)
    return hashed.collision_report(
        read_repartitioned_clicks(spark, data_dir), tokens, COMPARED_WIDTHS
    )


HASH_COLLISION_REPORT_SQL = f"""
SELECT width, sum(n)::BIGINT AS tokens, count(*) AS used_buckets, count(*) FILTER (n > 1) AS shared_buckets,
    sum(if(n > 1, n, 0))::BIGINT AS colliding_tokens, max(n) AS max_load
FROM (
    SELECT width, count(DISTINCT token) AS n
    FROM (SELECT DISTINCT token, unnest({list(COMPARED_WIDTHS)}) AS width FROM {_NUMBERED_TOKENS})
    GROUP BY width, {sql.md5_low_bits("token")} % width)
GROUP BY width
"""


def _bucket_counts(clicks: DataFrame, tokens: Column) -> DataFrame:
    # Deduplicate after hashing, when each click has been reduced to a short array of integers.
    return hashed.explode_buckets(
        hashed.encode(clicks, ["click_id"], tokens).distinct()
    )


def _bucket_counts_sql(clicks: str, tokens: str) -> str:
    return f"""
    SELECT click_id, idx, count(*)::DOUBLE AS val
    FROM (SELECT click_id, unnest({sql.hash_buckets(tokens)}) AS idx FROM {clicks}) GROUP BY ALL"""


def hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct click as hash bucket counts, excluding the install time."""
    return _bucket_counts(
        read_repartitioned_clicks(spark, data_dir), positional_tokens(LEAK_FREE_FIELDS)
    )


HASH_ENCODE_SQL = _bucket_counts_sql(sql.DISTINCT_CLICKS, sql.tokens())


def named_hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `hash_encode`, but use `name=value` tokens, which preserve non-ASCII text and are unique across fields."""
    return _bucket_counts(
        read_repartitioned_clicks(spark, data_dir), named_tokens(LEAK_FREE_FIELDS)
    )


NAMED_HASH_ENCODE_SQL = _bucket_counts_sql(
    sql.DISTINCT_CLICKS,
    "[" + ", ".join(f"concat('{field}=', {field})" for field in LEAK_FREE_FIELDS) + "]",
)


def enriched_hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `hash_encode`, but replace time fields with app attributes, for apps with a complete catalog entry."""
    apps = apps_from_catalog(read_table(spark, data_dir, "app_catalog"))
    clicks = with_attribute_fields(read_repartitioned_clicks(spark, data_dir), apps)
    return _bucket_counts(clicks, positional_tokens(ENRICHED_FIELDS))


ENRICHED_HASH_ENCODE_SQL = _bucket_counts_sql(
    f"""{sql.DISTINCT_CLICKS}
    JOIN (SELECT app_id, {sql.ATTRIBUTES_AS_TEXT} FROM app_catalog WHERE {sql.IS_COMPLETE}) USING (app_id)""",
    sql.tokens(ENRICHED_FIELDS),
)
