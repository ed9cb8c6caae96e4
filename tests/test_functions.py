from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from convlab.functions.hashing import (
    bucket,
    hashed_features,
    named_tokens,
    positional_tokens,
)
from convlab.functions.logistic import log_loss, probability
from convlab.functions.text import (
    ascii_only,
    decimal_text,
    format_log_time,
    parse_log_time,
)
from convlab.operators import hashed
from tests import brute_force


def apply_column_function(spark, function, *columns):
    df = spark.createDataFrame(
        pa.table({f"c{i}": values for i, values in enumerate(columns)})
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def test_ascii_only_strips_non_ascii_without_transliterating(spark):
    assert apply_column_function(
        spark, ascii_only, ["café😀x", " A\t\x7f\x80", "", None]
    ) == ["cafx", " A\t\x7f", "", None]


def test_bucket_matches_known_values(spark):
    tokens = ["0a", "1US", "2ios", "111"]
    assert apply_column_function(spark, bucket, tokens) == [1967, 22948, 6248, 5736]
    assert apply_column_function(spark, lambda token: bucket(token, 1000), tokens) == [
        991,
        4,
        896,
        688,
    ]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(st.text(), min_size=1),
    st.integers(1, 2**31) | st.sampled_from([1, 2, 16, 2**17, 2**31]),
)
def test_bucket_equals_full_md5_digest_modulo_width(spark, tokens, width):
    assert apply_column_function(spark, lambda token: bucket(token, width), tokens) == [
        brute_force.md5(t) % width for t in tokens
    ]


@pytest.mark.parametrize("width", [0, -4, 2**31 + 1])
def test_bucket_rejects_invalid_widths(spark, width):
    with pytest.raises(ValueError, match="modulus"):
        bucket(F.lit("a"), width)


def test_hashed_features_sum_collisions_and_deduplicate_tokens(spark):
    df = spark.range(1).select(
        hashed_features(F.lit(["0a", "1US", "2ios", "0a"]), 4).alias("features")
    )
    assert dict(hashed.explode_buckets(df).collect()) == {0: 2.0, 3: 1.0}
    assert hashed.with_vectors(df, 4).first().features == SparseVector(
        4, {0: 2.0, 3: 1.0}
    )


def test_only_positional_tokens_collide_across_fields_and_drop_non_ascii(spark):
    values = dict.fromkeys("abcdefghijkl", "é") | {"a": None, "b": "11", "l": "1"}
    df = spark.range(1).select(
        *(F.lit(value).cast("string").alias(name) for name, value in values.items())
    )
    positional, named = df.select(
        positional_tokens(list(values)), named_tokens(list(values))
    ).first()
    assert positional[:3] + positional[-1:] == ["0", "111", "2", "111"]
    assert named[:3] + named[-1:] == ["a=", "b=11", "c=é", "l=1"]


def test_log_loss_avoids_log_zero_without_clipping(spark):
    losses = apply_column_function(
        spark, log_loss, [0.5, 0.0, 1.0, 1e-15, 1e-300], [1, 1, 0, 1, 0]
    )
    assert losses == pytest.approx(
        [0.693147, 25.328436, 25.328436, 34.538776, 0], abs=1e-6
    )
    assert not np.signbit(losses).any()


def test_probability_saturates_to_zero_and_one_at_extreme_margins(spark):
    margins = [0.0, 2.0, 37.0, 1e308, -709.5, -1e308]
    assert apply_column_function(spark, probability, margins) == [
        0.5,
        pytest.approx(0.880797),
        1.0,
        1.0,
        0.0,
        0.0,
    ]


def test_decimal_text_uses_shortest_form_without_scientific_notation(spark):
    numbers = [
        4.0,
        4.37,
        0.0,
        -2.5,
        0.001,
        0.00012,
        -1e-7,
        1e7,
        1.05e7,
        12345678.25,
        -1.5e12,
        0.1 + 0.2,
    ]
    assert apply_column_function(spark, decimal_text, numbers) == [
        np.format_float_positional(x, trim="0") for x in numbers
    ]


def test_parse_log_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    assert apply_column_function(
        spark, parse_log_time, [*invalid_timestamps, "2024-02-29 23:59:59"]
    ) == [
        *[None] * len(invalid_timestamps),
        datetime(2024, 2, 29, 23, 59, 59),
    ]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    def round_trip(text):
        return format_log_time(parse_log_time(text) + F.expr("INTERVAL 0.999 SECONDS"))

    assert apply_column_function(spark, round_trip, ["2024-03-10 02:30:00"]) == [
        "2024-03-10 02:30:00"
    ]
