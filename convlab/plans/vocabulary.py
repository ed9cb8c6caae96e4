"""Jobs that build and extend a stored one-hot vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.operators.onehot import build_vocabulary, find_vocabulary_additions
from convlab.schema import CLICK_FIELDS
from convlab.sources.outputs import Output

_DATED_VOCABULARY_SCHEMA = (
    "field_no int, field_value string, first_date date, idx bigint"
)


def write_vocabulary(
    clicks: DataFrame, output: Output, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Write and return a new `vocabulary` built from the click features."""
    with output.commit() as version:
        return version.write("vocabulary", build_vocabulary(clicks, fields))


def append_to_vocabulary(
    clicks: DataFrame, output: Output, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Append new features from one or more days of clicks to the stored vocabulary, and return the full vocabulary.

    Each run writes only its `additions`, so indices used by saved models never change.
    """
    existing_vocabulary = output.read_all("additions", _DATED_VOCABULARY_SCHEMA)
    additions = find_vocabulary_additions(
        existing_vocabulary, clicks, fields, F.col("received_at").cast("date")
    )
    with output.commit() as version:
        version.write("additions", additions)
    return output.read_all("additions", _DATED_VOCABULARY_SCHEMA)
