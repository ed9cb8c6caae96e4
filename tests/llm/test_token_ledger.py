import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convlab.llm.token_ledger import TokenLedger, count_words
from convlab.llm.tokenizing import SharedTokenizer, default_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, generate_words


def make_documents_df(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, lang string"
    )
    return docs.withColumns({"tokenizer": F.lit("clash"), "n_tokens": F.lit(-1)})


def expected_token_totals(rows):
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    totals = defaultdict(lambda: np.zeros(3, dtype=int))
    for _, text, source, lang in rows:
        data = (text or "").encode()
        totals[source, lang, "words"] += 1, len(data), len(data.split())
        totals[source, lang, "bpe"] += (
            1,
            len(data),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
    return to_sorted_tuples((*group, *sums.tolist()) for group, sums in totals.items())


def test_incremental_totals_match_full_recount_after_each_batch(spark, output):
    ledger = TokenLedger(
        output,
        {"words": count_words, "bpe": SharedTokenizer(spark).count},
        compact_every=2,
    )
    rng, current_rows = random.Random(15), []
    for batch_id in (0, 1, 5, 6):
        texts = [
            (rng.randrange(30), " ".join(generate_words(rng, rng.randrange(20))))
            for _ in range(15)
        ]
        texts += [
            *rng.sample(EDGE_CASE_ROWS, 4),
            (None, "no id"),
            (40, "long " * 50_000),
            texts[0],
        ]
        upserts = [
            (
                *row,
                rng.choice(["web", f"once{batch_id}", None]),
                rng.choice(["en", None]),
            )
            for row in texts
        ]
        deletes = [None, *rng.choices(range(35), k=10)]
        assert ledger.commit(
            batch_id,
            make_documents_df(spark, upserts),
            spark.createDataFrame(zip(deletes), "doc_id bigint"),
        )
        changed_ids = {*deletes, *(row[0] for row in upserts)} - {None}
        current_rows = [
            row for row in current_rows if row[0] not in changed_ids
        ] + upserts
        assert to_sorted_tuples(ledger.totals().collect()) == expected_token_totals(
            current_rows
        )


def test_batch_commit_is_idempotent_across_retries(spark, output):
    docs = make_documents_df(spark, [(1, "a b", "web", "en")])
    ledger = TokenLedger(output, {"words": count_words})
    with pytest.raises(PySparkException):
        TokenLedger(output, {"words": lambda text: F.raise_error(text)}).commit(3, docs)
    assert ledger.totals().collect() == []
    assert [
        ledger.commit(3, docs),
        ledger.commit(3, docs.withColumn("doc_id", F.lit(2))),
    ] == [True, False]
    assert ledger.commit(4, make_documents_df(spark, [])) and ledger.commit(5)
    assert to_sorted_tuples(ledger.totals().collect()) == [
        ("web", "en", "words", 1, 3, 2)
    ]
    with pytest.raises(ValueError, match="comes after"):
        ledger.commit(2, docs)
    assert ledger.commit(6, deletes=docs) and ledger.totals().collect() == []
