"""Column names and schemas for click records, app attributes and input tables."""

from typing import NamedTuple

# The 24 categorical click fields, in raw log order. The label is the last field of the record.
CLICK_FIELDS = (
    "click_time",
    "install_time",
    *(f"f{position:02}" for position in range(2, 21)),
    "app_id",
    "f22",
    "f23",
)
RECORD_FIELD_COUNT = len(CLICK_FIELDS) + 1

# `install_time` is only populated after an install, so using it as a feature would leak the label.
LEAK_FREE_FIELDS = tuple(field for field in CLICK_FIELDS if field != "install_time")
NON_TIME_FIELDS = tuple(field for field in LEAK_FREE_FIELDS if field != "click_time")

HASH_WIDTH = 2**15

# Sentinel for the intercept row of a weights table: `idx` in a hashed model, `field_no` in a one-hot model.
INTERCEPT_INDEX = -1


class AppAttribute(NamedTuple):
    column: str
    response_key: str
    data_type: str


# App attributes used to enrich clicks, with their keys in the app store lookup response.
APP_ATTRIBUTES = (
    AppAttribute("content_rating", "contentAdvisoryRating", "string"),
    AppAttribute("currency", "currency", "string"),
    AppAttribute("avg_rating", "averageUserRating", "double"),
    AppAttribute("genre_id", "primaryGenreId", "bigint"),
    AppAttribute("genre_name", "primaryGenreName", "string"),
    AppAttribute("price", "formattedPrice", "string"),
    AppAttribute("rating_count", "userRatingCount", "bigint"),
)
ATTRIBUTE_COLUMNS = tuple(attribute.column for attribute in APP_ATTRIBUTES)
ENRICHED_FIELDS = NON_TIME_FIELDS + ATTRIBUTE_COLUMNS

CLICK_RECORD_SCHEMA = (
    ", ".join(f"{field} string" for field in CLICK_FIELDS) + ", label int"
)
_ATTRIBUTES_SCHEMA = ", ".join(
    f"{attribute.column} {attribute.data_type}" for attribute in APP_ATTRIBUTES
)

TABLE_SCHEMAS = {
    "ad_clicks": f"click_id bigint, {CLICK_RECORD_SCHEMA}, received_at timestamp_ntz",
    "click_lines": "line_id bigint, log_file string, arrived_at timestamp_ntz, line string",
    "late_installs": "click_id bigint, installed_at timestamp_ntz, received_at timestamp_ntz",
    "app_lookups": "fetch_id bigint, app_id string, fetched_at timestamp_ntz, http_status int, body string",
    "app_catalog": f"app_id string, {_ATTRIBUTES_SCHEMA}, updated_at timestamp_ntz",
    "model_weights": "model string, idx int, weight double",
    "onehot_weights": "model string, field_no int, field_value string, weight double",
    "score_log": (
        "score_id bigint, click_id bigint, model string, split string, "
        "scored_at timestamp_ntz, p double, label int"
    ),
}
