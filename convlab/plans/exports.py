"""Jobs that export the raw log for downstream consumers as an enriched log, training sets or scores.

Each job writes invalid lines to `rejected`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.operators import hashed
from convlab.operators.enrichment import (
    apps_from_responses,
    coverage,
    with_attribute_fields,
)
from convlab.operators.lines import (
    SEPARATOR,
    click_record,
    parse_clicks,
    get_rejected_lines,
)
from convlab.operators.sampling import TRAIN_VALIDATION_SPLIT, Split
from convlab.operators.scoring import score_hashed, score_onehot_models
from convlab.schema import ATTRIBUTE_COLUMNS, CLICK_FIELDS, HASH_WIDTH
from convlab.sources.outputs import Output
from convlab.sources.tables import ensure_min_partitions


def export_enriched_log(
    lines: DataFrame, responses: DataFrame, output: Output
) -> DataFrame:
    """Append the seven app attributes to each valid line with a successful lookup; return (`line_id`, `record`).

    Records are written verbatim to `records` and as tab-separated lines to `text`. The text format has no escaping,
    so tabs and line breaks in attributes become spaces there; `totals` counts the affected records as `altered`.
    `lookups` counts the retained and dropped lines by status.
    """
    clicks = parse_clicks(lines)
    apps = apps_from_responses(responses)
    sanitized = F.concat_ws(
        SEPARATOR,
        click_record(),
        *(F.translate(name, "\t\r\n", "   ") for name in ATTRIBUTE_COLUMNS)
    )
    enriched = with_attribute_fields(clicks, apps).select(
        "line_id",
        F.concat_ws(SEPARATOR, click_record(), *ATTRIBUTE_COLUMNS).alias("record"),
        F.when(F.concat(*ATTRIBUTE_COLUMNS).rlike(r"[\t\r\n]"), sanitized).alias(
            "written_as"
        ),
    )
    with output.commit() as version:
        version.write("rejected", get_rejected_lines(lines))
        version.write("lookups", coverage(clicks, apps))
        records = version.write("records", enriched)
        records.select(F.coalesce("written_as", "record")).write.text(
            version.location("text")
        )
        version.write(
            "totals",
            records.agg(
                F.count("*").alias("records"), F.count("written_as").alias("altered")
            ),
        )
    return records.drop("written_as")


def export_training_sets(
    lines: DataFrame,
    output: Output,
    split: Split = TRAIN_VALIDATION_SPLIT,
    width: int = HASH_WIDTH,
) -> DataFrame:
    """Write and return `examples`: labels and hashed `pyspark.ml` feature vectors, partitioned by split."""
    clicks = split.assign(
        parse_clicks(ensure_min_partitions(lines, "line_id")), "line_id"
    )
    encoded = hashed.encode(
        clicks, ["line_id", "split", F.col("label").cast("double")], width=width
    )
    with output.commit() as version:
        version.write("rejected", get_rejected_lines(lines))
        return version.write(
            "examples", hashed.with_vectors(encoded, width), partition_by=["split"]
        )


def score_lines(
    lines: DataFrame, weights: DataFrame, output: Output, width: int = HASH_WIDTH
) -> DataFrame:
    """Write and return `scores`: every hashed model's predicted probability for each line, labelled or not."""
    examples = hashed.encode(
        parse_clicks(ensure_min_partitions(lines, "line_id"), labelled=False),
        ["line_id"],
        width=width,
    )
    with output.commit() as version:
        version.write("rejected", get_rejected_lines(lines, labelled=False))
        return version.write(
            "scores", score_hashed(examples, weights, width).drop("margin")
        )


def score_lines_onehot(
    lines: DataFrame, weights: DataFrame, output: Output
) -> DataFrame:
    """Like `score_lines`, but for one-hot models of any size. Also returns the `active` feature count and `margin`."""
    clicks = parse_clicks(ensure_min_partitions(lines, "line_id"), labelled=False)
    with output.commit() as version:
        version.write("rejected", get_rejected_lines(lines, labelled=False))
        return version.write(
            "scores", score_onehot_models(clicks, CLICK_FIELDS, weights, "line_id")
        )
