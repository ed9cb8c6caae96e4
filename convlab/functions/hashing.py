"""Feature tokenization and MD5-based feature hashing.

MD5 gives the same buckets in every language, so a saved model can be served without Spark.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal
from convlab.functions.text import ascii_only, null_to_empty
from convlab.schema import HASH_WIDTH

SEEDED_HASH_RANGE = 2**32
_MAX_GENERAL_MODULUS = 2**31


def _parse_hex_slice(digest: Column, start: int, num_digits: int) -> Column:
    # A binary substring is a direct slice, whereas a string substring scans the characters twice.
    return F.conv(
        F.substring(digest.cast("binary"), start, num_digits).cast("string"), 16, 10
    ).cast("bigint")


def digest_mod(digest: Column, modulus: int) -> Column:
    """Interpret a 32-digit hex digest as an unsigned integer and return it modulo `modulus`."""
    if not (1 <= modulus <= _MAX_GENERAL_MODULUS or modulus == SEEDED_HASH_RANGE):
        raise ValueError(f"modulus must lie from 1 to 2^31 or be 2^32, not {modulus}")
    if modulus.bit_count() == 1:
        num_digits = max(1, math.ceil((modulus.bit_length() - 1) / 4))
        return _parse_hex_slice(digest, 33 - num_digits, num_digits) % modulus
    # Horner's rule over the four 32-bit words keeps every intermediate value within a bigint.
    remainder = F.lit(0)
    for start in range(1, 33, 8):
        remainder = (
            remainder * SEEDED_HASH_RANGE + _parse_hex_slice(digest, start, 8)
        ) % modulus
    return remainder


def seeded_hash(key: Column | str, seed: int) -> Column:
    """Return a deterministic hash of the seed and row key, uniformly distributed over [0, 2^32)."""
    key = F.col(key) if isinstance(key, str) else key
    return digest_mod(
        F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), SEEDED_HASH_RANGE
    )


def bucket(token: Column, width: int = HASH_WIDTH) -> Column:
    """Hash a token into one of `width` buckets."""
    return digest_mod(F.md5(token), width).cast("int")


def positional_tokens(fields: Sequence[str]) -> Column:
    """Build one token per field: its position in `fields` followed by its ASCII-only value, with no separator.

    The saved models use this format. It is ambiguous: '11' at position 1 collides with '1' at position 11.
    """
    positions = array_literal(
        [str(position) for position in range(len(fields))], "string"
    )
    return F.zip_with(
        positions,
        F.array(*fields),
        lambda position, value: F.concat(position, null_to_empty(ascii_only(value))),
    )


def named_tokens(fields: Sequence[str]) -> Column:
    """Build one `name=value` token per field. All characters are preserved, and no token depends on other fields."""
    prefixes = array_literal([f"{field}=" for field in fields], "string")
    return F.zip_with(
        prefixes,
        F.array(*fields),
        lambda prefix, value: F.concat(prefix, null_to_empty(value)),
    )


def hashed_features(tokens: Column, width: int = HASH_WIDTH) -> Column:
    """Hash each distinct token to a bucket, preserving order. If two tokens collide, their bucket appears twice."""
    return F.transform(F.array_distinct(tokens), lambda token: bucket(token, width))
