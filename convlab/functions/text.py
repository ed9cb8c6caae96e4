"""Parsing and formatting of click log fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII_PATTERN = r"[^\x00-\x7F]"
# Matches exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
_LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string, which is treated as a regular category."""
    return F.coalesce(text, F.lit(""))


def ascii_only(text: Column) -> Column:
    """Remove all characters above U+007F, skipping the regex for text that is already ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.regexp_replace(text, _NON_ASCII_PATTERN, "")
    )


def decimal_text(number: Column) -> Column:
    """Format a double as its shortest decimal with a fractional part (4.0, 4.37), never in scientific notation."""
    text = number.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(text, r"\.?0*E.*|[-.]", "")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large_text = F.overlay(padded, F.lit("."), exponent + 2, 0)
    small_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    expanded = F.concat(
        F.when(number < 0, "-").otherwise(""),
        F.when(exponent < 0, small_text).otherwise(large_text),
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def parse_log_time(text: Column) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss as `timestamp_ntz`, returning null for malformed or invalid times."""
    return F.when(text.rlike(_LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_log_time(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds.

    `date_format` would convert through the session time zone and shift times that fall in a DST gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)
