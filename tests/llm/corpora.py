"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "score",
    "digest",
    "spans",
    "block",
    "n_lines",
    "ids",
    "_salt",
    "a.b",
]

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "x"),
    (904, "Ünïcödé İ ΣΑΣ 😀   \x00 \x1c end"),
    (-905, "A negative id, with UPPER case"),
    (2**62, "a very large id\n\nand a blank line\n"),
]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from `(doc_id, text)` pairs, adding columns that collide with internal column names."""
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(num_partitions)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, items, n_edits: int, alphabet):
    """Return the words or characters as a new list with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randrange(len(items) + 1)
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[pos : pos + n_removed] = rng.choices(alphabet, k=n_added)
    return items


def to_sorted_tuples(rows):
    """Convert rows to tuples, sorted by `repr` so that the ordering is null-safe."""
    return sorted((tuple(row) for row in rows), key=repr)


def find_true_runs(flags):
    """Return the maximal runs of true values as half-open `(start, end)` ranges."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
