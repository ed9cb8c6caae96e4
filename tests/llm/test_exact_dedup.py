import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from convlab.llm import exact_dedup, queries
from convlab.llm.corpus import row_key
from convlab.llm.exact_dedup import DigestCollisionError, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, to_sorted_tuples
from tests.sql_check import assert_matches_sql


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return to_sorted_tuples(
        (
            doc_id,
            min((i for i in ids if i is not None), default=None),
            len(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    separators = [" ", "  ", "\t", " \n", "\r\n\x0b", " "]
    whitespace_variants = [
        (
            doc_id,
            f"text{rng.choice(separators)}{rng.randrange(40) if doc_id % 3 else 0}",
        )
        for doc_id in range(300)
    ]
    duplicate_id_rows = [
        (400, "twice"),
        (400, "twice"),
        (400, "same id"),
        (None, "twice"),
        (None, "no id"),
        (None, "no  id"),
    ]
    return [
        *whitespace_variants,
        *duplicate_id_rows,
        *EDGE_CASE_ROWS,
        (500, "long " * 400_000),
        (501, "long\n" * 400_000),
    ]


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (7, 2), (10, 3)])
def test_duplicate_groups_match_brute_force_across_partitions_and_fan_in(
    spark, rows, partitions, fan_in
):
    result = find_exact_duplicates(
        create_documents_df(spark, rows, partitions), fan_in
    ).collect()
    assert to_sorted_tuples(
        (r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in result
    ) == brute_force_exact_dedup(rows)
    retained_rows = [row for row in result if row.kept]
    assert all(row.doc_id == row.keep_id for row in retained_rows)
    assert Counter(bytes(row.digest) for row in retained_rows) == Counter(
        {bytes(row.digest) for row in result}
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, rows):
    result = find_exact_duplicates(
        create_documents_df(spark, rows), digest=lambda text: F.unhex(F.lit("00ff00ff"))
    ).collect()
    assert to_sorted_tuples(row[:3] for row in result) == to_sorted_tuples(
        row[:3] for row in brute_force_exact_dedup(rows)
    )


def test_group_with_distinct_texts_raises_collision_error(spark):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    members_df = docs_df.select(
        row_key(), F.lit(0).alias("identity"), F.lit(2).alias("group_size")
    )
    with pytest.raises(DigestCollisionError, match="document 1"):
        exact_dedup._check_digest_collisions(docs_df, members_df)


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, medium_dir), queries.EXACT_DEDUP_SQL, medium_dir
    )
