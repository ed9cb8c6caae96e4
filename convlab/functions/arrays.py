"""Array literals and sparse vectors.

A row's features are stored as a plain array of indices; an index that appears twice has the value 2.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SPARSE_VECTOR_TAG = 0


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array expression that the optimizer constant-folds into a single literal.

    `lit(values)` would need one JVM call and one expression node per element.
    """
    return F.from_json(
        F.lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def distinct_indices(features: Column) -> Column:
    """Return the indices of the nonzero features in ascending order."""
    return F.sort_array(F.array_distinct(features))


def index_counts(features: Column, indices: Column) -> Column:
    """Count occurrences of each index in `distinct_indices(features)`. Most rows have no duplicates and skip the scan."""
    counts = F.transform(
        indices, lambda idx: F.size(features) - F.size(F.array_remove(features, idx))
    )
    all_ones = F.array_repeat(F.lit(1.0), F.size(indices))
    return F.when(F.size(indices) == F.size(features), all_ones).otherwise(
        counts.cast("array<double>")
    )


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a `pyspark.ml` sparse vector. `from_json` is the only built-in that can return the vector type."""
    fields = F.struct(
        F.lit(_SPARSE_VECTOR_TAG).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
