"""Queries that inspect, parse and export the raw text log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.operators import lines, sampling
from convlab.plans.exports import export_enriched_log, export_training_sets
from convlab.plans.ingest import quarantine_lines
from convlab.queries import sql_parts as sql
from convlab.schema import CLICK_FIELDS
from convlab.sources.outputs import fresh_output
from convlab.sources.tables import read_table


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 log lines."""
    return lines.preview(read_table(spark, data_dir, "click_lines"))


LOG_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY line_id)::INT AS place, line_id, field_count, line
FROM {sql.LINES} QUALIFY place <= 20
"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per log file to check data quality before use."""
    return lines.audit_files(read_table(spark, data_dir, "click_lines"))


LOG_FILE_AUDIT_SQL = f"""
SELECT log_file, count(*) AS n,
    count(*) FILTER (reason = 'too_short') AS too_short,
    count(*) FILTER (reason = 'bad_label') AS bad_label,
    count(*) FILTER (reason IS NULL) AS valid,
    count(*) FILTER (reason IS NULL AND field_count > 25) AS extra_fields,
    count(*) FILTER (fields[25] = '1') AS installs,
    max(length(line))::INT AS longest
FROM {sql.LINES} GROUP BY log_file
"""


def parse_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a click with 24 named fields and a label."""
    clicks = lines.parse_clicks(read_table(spark, data_dir, "click_lines"))
    return clicks.select("line_id", *CLICK_FIELDS, "label")


PARSE_TSV_SQL = (
    f"SELECT line_id, {', '.join(CLICK_FIELDS)}, label FROM {sql.VALID_LINES}"
)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would break training, along with the rejection reason."""
    raw_lines = read_table(spark, data_dir, "click_lines").drop("arrived_at")
    return quarantine_lines(raw_lines, fresh_output(spark, "quarantine"))


REJECTED_LINES_SQL = f"""
SELECT line_id, log_file, field_count, reason, line FROM {sql.LINES} WHERE reason IS NOT NULL
"""


def downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the raw lines for cheaper experiments."""
    raw_lines = read_table(spark, data_dir, "click_lines").drop("arrived_at")
    return sampling.downsample(raw_lines, "line_id", fraction=0.1, seed=32)


DOWNSAMPLE_SQL = f"""
SELECT line_id, log_file, line FROM click_lines WHERE {sql.draw("line_id")} < floor(0.1 * 2 ** 32)
"""


def enriched_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with seven app attributes appended to each line, dropping lines whose lookup failed."""
    raw_lines = read_table(spark, data_dir, "click_lines")
    responses = read_table(spark, data_dir, "app_lookups")
    return export_enriched_log(
        raw_lines, responses, fresh_output(spark, "enriched-log")
    )


ENRICHED_LOG_EXPORT_SQL = f"""
SELECT line_id, array_to_string(fields[:25] || [{sql.ATTRIBUTES}], chr(9)) AS record FROM {sql.ENRICHED_LINES}
"""


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and validation sets of labelled sparse vectors and return each vector's size, indices and values."""
    examples = export_training_sets(
        read_table(spark, data_dir, "click_lines"), fresh_output(spark, "examples")
    )
    return examples.withColumn("vector", F.unwrap_udt("features")).selectExpr(
        "line_id",
        "split",
        "label",
        "vector.size AS width",
        "vector.indices",
        "vector.values AS counts",
    )


TRAINING_SET_EXPORT_SQL = f"""
SELECT line_id, {sql.train_validation_split("line_id")} AS split, label::DOUBLE AS label, 32768 AS width,
    list(idx ORDER BY idx) AS indices, list(n::DOUBLE ORDER BY idx) AS counts
FROM (
    SELECT line_id, label, idx, count(*) AS n
    FROM (SELECT line_id, label, unnest({sql.hash_buckets()}) AS idx FROM {sql.VALID_LINES}) GROUP BY ALL)
GROUP BY line_id, label
"""
