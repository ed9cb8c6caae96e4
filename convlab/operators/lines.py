"""Validation and parsing of the raw click log, read as a `line` column of unquoted, tab-separated fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.schema import CLICK_FIELDS, RECORD_FIELD_COUNT

SEPARATOR = "\t"
TOO_SHORT = "too_short"
BAD_LABEL = "bad_label"


class InvalidLinesError(ValueError):
    """Raised when the log contains lines that are invalid for training and the caller chose to fail on them."""


def field_count() -> Column:
    """Count a line's fields as tabs plus one. Empty fields count, so an empty line has one field."""
    return (
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit(SEPARATOR))) + 1
    )


def click_record() -> Column:
    """Return the line up to and including its label, dropping any extra fields."""
    return F.substring_index("line", SEPARATOR, RECORD_FIELD_COUNT)


def _label_text() -> Column:
    return F.substring_index(click_record(), SEPARATOR, -1)


def rejection_reason(labelled: bool = True) -> Column:
    """Return the reason a line is invalid, or null if it is valid. Lines used only for scoring need no label."""
    if not labelled:
        return F.when(field_count() < len(CLICK_FIELDS), TOO_SHORT)
    return F.when(field_count() < RECORD_FIELD_COUNT, TOO_SHORT).when(
        ~_label_text().isin("0", "1"), BAD_LABEL
    )


def parse_clicks(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Parse valid lines into the 24 named click columns, plus `label` if `labelled`."""
    # coalesce makes each field non-nullable, so Spark does not split the line again to null-check a join key.
    field_exprs = [
        f"coalesce(_fields[{position}], '') AS {name}"
        for position, name in enumerate(CLICK_FIELDS)
    ]
    clicks = (
        lines.filter(rejection_reason(labelled).isNull())
        .withColumn("_fields", F.split("line", SEPARATOR, RECORD_FIELD_COUNT + 1))
        .selectExpr("* EXCEPT (_fields)", *field_exprs)
    )
    return (
        clicks.withColumn("label", (_label_text() == "1").cast("int"))
        if labelled
        else clicks
    )


def get_rejected_lines(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Return exactly the lines that `parse_clicks` drops, with their `field_count` and `reason`."""
    return lines.select(
        *(column for column in lines.columns if column != "line"),
        field_count().alias("field_count"),
        rejection_reason(labelled).alias("reason"),
        "line",
    ).filter(F.col("reason").isNotNull())


def fail_on_rejected(rejected_lines: DataFrame) -> None:
    """Raise `InvalidLinesError` with the count per reason if `rejected_lines` is not empty."""
    counts = sorted(rejected_lines.groupBy("reason").count().collect())
    if counts:
        raise InvalidLinesError(
            "invalid lines: " + ", ".join(f"{n} {reason}" for reason, n in counts)
        )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report valid and invalid line counts, installs and maximum line length per `log_file`."""
    is_valid = F.col("reason").isNull()
    return (
        lines.withColumn("reason", rejection_reason())
        .groupBy("log_file")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("reason") == TOO_SHORT).alias(TOO_SHORT),
            F.count_if(F.col("reason") == BAD_LABEL).alias(BAD_LABEL),
            F.count_if(is_valid).alias("valid"),
            F.count_if(is_valid & (field_count() > RECORD_FIELD_COUNT)).alias(
                "extra_fields"
            ),
            F.count_if(is_valid & (_label_text() == "1")).alias("installs"),
            F.max(F.length("line")).alias("longest"),
        )
    )


def preview(lines: DataFrame, num_lines: int = 20) -> DataFrame:
    """Return the first `num_lines` lines by `line_id`. The result does not depend on how the log is stored."""
    first_lines = lines.orderBy("line_id").limit(num_lines)
    records = F.sort_array(
        F.collect_list(F.struct("line_id", field_count().alias("field_count"), "line"))
    )
    return first_lines.select(F.posexplode(records)).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )
