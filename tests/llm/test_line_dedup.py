import random

import pytest
from pyspark.sql import functions as F

from convlab.llm import line_dedup, long_lines
from convlab.llm.edit_distance import (
    bounded_distance,
    char_class_counts,
    is_within,
    is_within_distance_piecewise,
    last_bytes,
    edit_distance_lower_bound,
)
from convlab.llm.line_dedup import SegmentScheme, deduplicate_lines, drop_repeated_lines
from convlab.operators.joins import BROADCAST_LIMIT_SETTING
from convlab.workspace import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    to_sorted_tuples,
    generate_words,
)
from tests.query_plans import physical_plan


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_length):
    def is_near_duplicate(a, b):
        shorter_length = min(len(a), len(b))
        bound = max(max_edits, shorter_length // 20)
        return (
            shorter_length >= min_length
            and abs(len(a) - len(b)) <= bound
            and distance(a, b) <= bound
        )

    seen = set()
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            if not line.strip(" \t\x0b\x0c\r"):
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        yield doc_id, text and "\n".join(retained_lines), len(lines), n_exact, n_near


def test_bit_parallel_distance_matches_reference_levenshtein(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choices("abé😀", k=rng.randrange(25))) for _ in range(600)]
    pairs = [
        (base, "".join(apply_random_edits(rng, base, rng.randrange(7), "abé😀")))
        for base in bases
    ]
    bounds = [0, 1, 2, 4]
    distance_cols = (
        bounded_distance(F.col("a"), F.col("b"), bound).alias(f"d{bound}")
        for bound in bounds
    )
    for a, b, *actual in (
        spark.createDataFrame(pairs, "a string, b string")
        .select("a", "b", *distance_cols)
        .collect()
    ):
        assert actual == [
            distance(a, b) if distance(a, b) <= bound else None for bound in bounds
        ], (a, b)


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 24), (3, 7)])
def test_line_dedup_matches_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    bases = [
        "".join(rng.choices("abcdé😀 ", k=length))
        for length in (6, 9, 23, 24, 25, 30, 35, 47, 48, 60, 64, 72)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                "".join(
                    apply_random_edits(rng, rng.choice(bases), rng.randrange(6), "abé")
                )
                for _ in range(5)
            ),
        )
        for doc_id in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (100, "again\n" * 20_000)]
    result = deduplicate_lines(
        create_documents_df(spark, rows), max_edits, min_length
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_line_dedup(rows, max_edits, min_length)
    )
    assert sum(row.n_near for row in result) > 30


def test_is_within_matches_reference_levenshtein_for_any_bound(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choices("abéè😀", k=rng.randrange(1, 60))) for _ in range(150)]
    pairs = [
        (base, "".join(apply_random_edits(rng, base, rng.randrange(25), "abéè😀")))
        for base in bases
    ]
    cases = [
        (prefix + a, prefix + b, n_edits - delta, not delta)
        for (a, b), prefix in zip(pairs, ["", "é" * 3_000] * 75)
        if (n_edits := distance(a, b))
        for delta in (0, 1)
    ]
    cases_df = spark.createDataFrame(
        cases, "a string, b string, bound int, close boolean"
    )
    assert cases_df.filter(
        is_within(F.col("a"), F.col("b"), F.col("bound")) == F.col("close")
    ).count() == len(cases)


def test_piecewise_check_accepts_reworded_texts_without_false_positives(spark):
    rng, cases = random.Random(11), []
    for n_words in (1, 12, 60, 250, 300):
        words = generate_words(rng, n_words)
        a = " ".join(words)
        b = " ".join(
            rng.choice(["", "é😀"]) if i % 25 == 0 else w for i, w in enumerate(words)
        )
        n_edits = distance(a, b)
        cases += [
            (a, b, n_edits, True),
            (b, a, n_edits, True),
            (a, b, n_edits - 1, False),
            (a, "#" * len(a), 0, False),
        ]
    columns = F.col("a"), F.col("b"), F.col("bound")
    cases_df = spark.createDataFrame(
        cases, "a string, b string, bound int, close boolean"
    )
    assert cases_df.select(
        is_within_distance_piecewise(*columns), is_within(*columns)
    ).collect() == [(expected,) * 2 for *_, expected in cases]


def test_last_bytes_returns_one_byte_per_character(spark):
    lines = ["", "plain", "é", "aé€😀\x00\x7f\x80ÿ\u0085z😀😀", "日本語の文"]
    result_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).select("line", last_bytes(F.col("line")))
    assert dict(result_df.collect()) == {
        line: bytes(char.encode()[-1] for char in line) for line in lines
    }


def test_long_lines_allow_one_edit_per_twenty_characters(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for length in (59, 60, 61, 80, 199, 200, 1_500, 6_000):
        for extra_edits in (0, 1):
            # Spread the edits evenly to leave as few segments intact as possible.
            line, n_edits = (
                " ".join(generate_words(rng, length))[:length],
                length // 20 + extra_edits,
            )
            edit_positions = {
                i * (length // (n_edits + 1)) + 8
                for i in rng.sample(range(n_edits + 1), n_edits)
            }
            expected[len(rows)] = 1 - extra_edits
            rows.append(
                (
                    len(rows),
                    line
                    + "\n"
                    + "".join(
                        "#" if i in edit_positions else char
                        for i, char in enumerate(line)
                    ),
                )
            )
    words = generate_words(rng, 150)
    reworded = ["another" if i % 40 == 0 else word for i, word in enumerate(words)]
    rows += [(100, " ".join(words)), (101, " ".join(reworded))]
    result = (
        deduplicate_lines(create_documents_df(spark, rows))
        .select("doc_id", "n_near")
        .collect()
    )
    assert dict(result) == {**expected, 100: 0, 101: 1}


def test_long_lines_match_across_length_ranges(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "_MIN_RANGE_CHARACTERS", 7_000)
    rng = random.Random(7)
    bases = [
        "".join(rng.choices("abcdé😀 ", k=length))
        for length in (59, 61, 80, 100, 121, 160, 240)
    ]
    bases += ["la la " * 23, "ab" * 45]
    lines = [
        apply_random_edits(rng, base, rng.randrange(len(base) // 14 + 1), "abé")
        for base in bases
        for _ in range(20)
    ]
    rows = list(enumerate("".join(line) for line in rng.sample(lines, len(lines))))
    result = deduplicate_lines(create_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_line_dedup(rows, 2, 24)
    )
    assert sum(row.n_near for row in result) > 60


def test_variant_cluster_does_not_materialize_all_pairs(spark):
    rng = random.Random(8)
    prefix, suffix = ("".join(rng.choices("abcdé😀 ", k=35)) for _ in range(2))
    infixes = ["".join(rng.choices("0123456789ABCDEF", k=12)) for _ in range(200)]
    infixes += ["x" + infix[:5] + "y" + infix[7:] for infix in infixes[100:140]]
    rows = [(i, prefix + infix + suffix) for i, infix in enumerate(infixes)]
    row_counts = []

    def materialize(df):
        row_counts.append((stored_df := store(df)).count())
        return stored_df

    duplicates_df = long_lines.find_near_duplicate_lines(
        spark.createDataFrame(rows, "place int, line string"), 20, 60, materialize
    )
    assert {row.place for row in duplicates_df.collect()} == set(range(200, 240))
    assert max(row_counts) < 5 * len(rows)


def test_variants_without_common_prefix_or_suffix_are_clustered(spark):
    rng = random.Random(9)
    infix = "".join(rng.choices("abcdé😀 ", k=60))
    lines = [
        infix.join("".join(rng.choices("0123456789ABCDEF", k=24)) for _ in range(2))
        for _ in range(200)
    ]
    lines += ["x" + line[:50] + line[51:] + "y" for line in lines[100:140]]
    row_counts = []

    def materialize(df):
        row_counts.append((stored_df := store(df)).count())
        return stored_df

    lines_df = spark.createDataFrame(list(enumerate(lines)), "place int, line string")
    assert {
        row.place
        for row in long_lines.find_near_duplicate_lines(
            lines_df, 20, 60, materialize
        ).collect()
    } == set(range(200, 240))
    assert max(row_counts) < 5 * len(lines)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_bitmap_filter_includes_or_excludes_exact_line_ids(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    all_ids = [
        start + offset
        for start in (0, 2**15 - 10, 2**33, 2**40)
        for offset in range(20)
    ]
    selected_ids = all_ids[:60:3]
    lines_df, ids_df = (
        spark.createDataFrame([(line_id,) for line_id in line_ids], "line_id long")
        for line_ids in (all_ids, selected_ids * 2)
    )
    for include in (True, False):
        result = long_lines._filter_by_line_ids(
            lines_df, ids_df, store, include
        ).collect()
        assert sorted(row.line_id for row in result) == [
            line_id for line_id in all_ids if (line_id in selected_ids) == include
        ]


def test_line_level_tables_are_not_broadcast(spark, monkeypatch):
    rng = random.Random(12)
    row_counts = []
    original_broadcast = F.broadcast
    lines = ["".join(rng.choices("abcdefgh ", k=80)) for _ in range(300)]
    rows = list(enumerate(lines + [line[:40] + "#" + line[41:] for line in lines]))

    def counting_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", counting_broadcast)
    duplicates_df = long_lines.find_near_duplicate_lines(
        spark.createDataFrame(rows, "place int, line string"), 20, 60, store
    )
    assert {row.place for row in duplicates_df.collect()} == set(range(300, 600))
    assert max(row_counts) < 10
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_ngram_extraction_avoids_interpreted_higher_order_functions(spark):
    lines_df = spark.range(3).selectExpr(
        "id AS line_id", "sha2(string(id), 256) AS line", "64 AS length"
    )
    ngram_scheme = long_lines.Grams(20, 60)
    for ngrams_df, expected_starts in (
        (ngram_scheme.probes(lines_df), range(0, 52, 3)),
        (ngram_scheme.entries(lines_df), [n for n in range(64) if n % 16 < 3]),
    ):
        assert "lambdafunction" not in physical_plan(ngrams_df)
        assert sorted(row.start for row in ngrams_df.collect()) == sorted(
            [*expected_starts] * 3
        )


def test_finds_all_matches_with_hot_and_repeated_ngrams(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(long_lines, "_MIN_SAMPLED_ENTRIES", 6)
    monkeypatch.setattr(long_lines, "_MERGED_LENGTH", 90)
    rng = random.Random(10)
    bases = [
        *("".join(rng.choices("abcdé😀 ", k=length)) for length in (70, 90, 140)),
        "la la " * 20,
        "ab" * 45,
    ]
    lines = sorted(
        {
            "".join(
                apply_random_edits(rng, base, rng.randrange(len(base) // 12), "abé")
            )
            for base in bases
            for _ in range(20)
        }
    )
    rows = list(enumerate(rng.sample(lines, len(lines))))
    duplicates_df = long_lines.find_near_duplicate_lines(
        spark.createDataFrame(rows, "place int, line string"), 20, 60, store
    )
    expected = {
        position
        for position, *_, n_near in brute_force_line_dedup(rows, 2, 60)
        if n_near
    }
    assert {row.place for row in duplicates_df.collect()} == expected
    assert 30 < len(expected) < len(rows) - len(bases)


def test_finds_all_matches_with_skewed_segment_key(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CROWD", 12)
    rng = random.Random(4)
    suffixes = ["".join(rng.choices("0123456789é😀", k=12)) for _ in range(30)]
    rows = [
        (
            doc_id,
            "Your parcel is number "
            + "".join(
                apply_random_edits(rng, rng.choice(suffixes), doc_id % 4, "05é😀")
            ),
        )
        for doc_id in range(90)
    ]
    result = deduplicate_lines(create_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_line_dedup(rows, 2, 24)
    )
    assert sum(row.n_near for row in result) > 15


def test_trace_keys_limit_candidate_pairs_for_templated_lines(spark):
    lines_df = spark.range(2_000).select(
        F.concat(F.lit("The checksum is "), F.md5(F.col("id").cast("string"))).alias(
            "line"
        )
    )
    bucket_sizes_df = (
        lines_df.select(
            F.explode(SegmentScheme(2, 24).traces(F.col("line"))).alias("trace")
        )
        .groupBy("trace")
        .count()
    )
    assert sum(n * (n - 1) // 2 for _, n in bucket_sizes_df.collect()) < 2_000


def test_drop_repeated_lines_preserves_columns_and_handles_ties(spark):
    long_line = "".join(random.Random(0).choices("abcdefgh ", k=200_000))
    rows = [
        (None, "first"),
        (1, "first\nown"),
        (1, "first\nown"),
        (2, "own\n\n"),
        (3, None),
        (4, ""),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (5, long_line), (6, f"x{long_line}x\nrest")]
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [
        (None, "first"),
        (1, "own"),
        (1, "own"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, "rest"),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        create_documents_df(spark, expected).collect()
    )


def test_empty_input(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []


def test_plans_skip_aqe_and_max_scan_count_is_independent_of_range_count(
    spark, monkeypatch
):
    rng = random.Random(13)
    lines = [
        "".join(rng.choices("abcdefgh ", k=length)) for length in range(420, 720, 5)
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(lines + [f"#{line}#" for line in lines])),
        "place int, line string",
    )

    def capture_plans(min_range_chars):
        plans = []

        def materialize(df):
            plans.append(physical_plan(df))
            return store(df)

        monkeypatch.setattr(long_lines, "_MIN_RANGE_CHARACTERS", min_range_chars)
        assert {
            row.place
            for row in long_lines.find_near_duplicate_lines(
                lines_df, 20, 60, materialize
            ).collect()
        } == set(range(60, 120))
        return plans

    one_range_plans = capture_plans(100_000)
    four_range_plans = capture_plans(18_000)
    assert (
        max(plan.count("Scan parquet") for plan in four_range_plans)
        == max(plan.count("Scan parquet") for plan in one_range_plans)
        > 0
    )
    assert not any("AdaptiveSparkPlan" in plan for plan in four_range_plans[1:])


def test_char_count_lower_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(14)
    alphabet = "abq\x00\\ é😀日"
    bases = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)]
    pairs = [
        ("a" * 9, "b" * 7),
        *(
            (base, "".join(apply_random_edits(rng, base, rng.randrange(9), alphabet)))
            for base in bases
        ),
    ]
    lower_bound_col = edit_distance_lower_bound(
        char_class_counts(F.col("a")), char_class_counts(F.col("b"))
    )
    result = (
        spark.createDataFrame(pairs, "a string, b string")
        .select("a", "b", lower_bound_col)
        .collect()
    )
    assert all(
        abs(len(a) - len(b)) <= lower_bound <= distance(a, b)
        for a, b, lower_bound in result
    )
    assert ("a" * 9, "b" * 7, 9) in result


def test_cluster_candidates_with_dissimilar_char_counts_skip_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        long_lines,
        "is_within",
        lambda a, b, _: F.raise_error(F.concat(a, b)).cast("boolean"),
    )
    rows = [
        (i, i, 300, "buy " * 25 + letter * 200)
        for i, letter in enumerate("abcdefghijkl")
    ]
    lines_df = store(
        spark.createDataFrame(rows, "line_id long, place int, length int, line string")
    )
    cluster_df = lines_df.select("line_id", F.lit(-1).cast("bigint").alias("family"))
    assert (
        long_lines._verify_cluster_candidates(
            cluster_df, lines_df, cluster_df, long_lines.Grams(20, 60), store
        ).collect()
        == []
    )
