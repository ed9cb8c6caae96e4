"""Parsing of app store lookup responses into typed attributes and a `status`."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.schema import APP_ATTRIBUTES, ATTRIBUTE_COLUMNS

OK = "ok"
INCOMPLETE = "incomplete"
NOT_FOUND = "not_found"
ERROR = "error"

# Patterns matching the `schema_of_variant` type names accepted for each column type.
_ACCEPTED_TYPES = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete() -> Column:
    """Return whether all seven attributes are non-null."""
    return reduce(
        operator.and_, (F.col(column).isNotNull() for column in ATTRIBUTE_COLUMNS)
    )


def is_ok() -> Column:
    return F.col("status") == OK


def _results(body: Column) -> Column:
    """Extract `results` as an array of JSON strings, or null if the body is not a valid JSON object."""
    # `from_json` ignores trailing text after a top-level object. Wrap the body so that such text fails to parse.
    wrapped_json = F.concat(F.lit('[{"body":'), body, F.lit(',"ended":true}]'))
    parsed = F.from_json(
        wrapped_json,
        "array<struct<body: struct<results: array<string>>, ended: boolean>>",
        _STRICT_JSON,
    )
    # Trailing text such as `,"x":1` is valid inside the wrapper object, but cannot also be valid inside an array.
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(
        is_single_value,
        F.get(F.filter(parsed, lambda wrapper: wrapper["ended"]), 0)["body"]["results"],
    )


def _cast_if_type_matches(value: Column, data_type: str) -> Column:
    """Cast the value if its JSON type matches, else return null. A plain cast coerces "12" to 12 and vice versa."""
    return F.when(
        F.schema_of_variant(value).rlike(_ACCEPTED_TYPES[data_type]),
        value.try_cast(data_type),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with a `status` and the first result's attributes, which are null unless the status is ok."""
    keep_cols = [column for column in responses.columns if column != "body"]
    # A JSON-encoded string result looks like an object in `_results`, so check for keys in the original body.
    has_keys = F.get_json_object(
        "body", f"$.results[0].{APP_ATTRIBUTES[0].response_key}"
    ).isNotNull()
    first_result = F.from_json(
        F.get("_results", 0),
        ", ".join(f"{key} variant" for _, key, _ in APP_ATTRIBUTES),
    )
    parsed_responses = (
        responses.withColumn("_results", _results(F.col("body")))
        .withColumns(
            {
                "_found": F.array_size("_results"),
                "_first": F.when(has_keys, first_result),
            }
        )
        .withColumns(
            {
                column: _cast_if_type_matches(F.col("_first")[key], data_type)
                for column, key, data_type in APP_ATTRIBUTES
            }
        )
    )
    status = (
        F.when(F.col("_found").isNull(), ERROR)
        .when(F.col("_found") == 0, NOT_FOUND)
        .when(is_complete(), OK)
        .otherwise(INCOMPLETE)
    )
    attributes = (
        F.when(is_ok(), F.col(column)).alias(column) for column in ATTRIBUTE_COLUMNS
    )
    return parsed_responses.withColumn("status", status).select(
        *keep_cols, "status", *attributes
    )


def get_latest_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest parsed response per app by `fetched_at`, breaking ties by the highest `fetch_id`."""
    response = F.struct("status", *ATTRIBUTE_COLUMNS, "fetched_at")
    latest_response = F.max_by(response, F.struct("fetched_at", "fetch_id"))
    return (
        parsed_responses.groupBy("app_id")
        .agg(latest_response.alias("newest"))
        .select("app_id", "newest.*")
    )
