"""Score documents with an n-gram model using stupid backoff (Brants, Popat, Xu, Och and Dean, 2007).

The model stays distributed as a hash-partitioned table of n-gram counts. Document n-grams are joined to that
table, and the resulting scores are summed per document.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.llm import corpus, kernels
from convlab.llm.kernels import Ragged
from convlab.llm.tally import BLOCK_BYTES, Tally


def score_documents(
    docs_df: DataFrame,
    reference_df: DataFrame | None = None,
    order: int = 3,
    backoff_factor: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unseen`, `n_backed_off`, `log10_score` and `perplexity` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's score is the count of the longest observed
    n-gram ending at that word (up to `order` words) divided by the count of its context, multiplied by
    `backoff_factor` for each context word dropped. An unseen word backs off once more and gets a count of 1.

    Counts come from all of `reference_df`. If it is omitted, they come from all other rows of `docs_df`
    (leave-one-out), since a model trained on a document contains all of its n-grams and would never back off.

    Null, empty or blank text has no words, a score of 0 and a null perplexity. IDs may be null or duplicated;
    duplicate rows count as separate documents. Empty input gives an empty result, and with an empty reference
    every word is unseen.
    """
    if order < 1 or not 0 < backoff_factor <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    texts_df = corpus.select_texts(docs_df)
    leave_one_out = reference_df is None
    tally = Tally.sized_for(
        (
            texts_df
            if leave_one_out
            else texts_df.union(corpus.select_texts(reference_df))
        ),
        block_bytes,
    )

    def hash_ngrams(texts: pa.Array) -> np.ndarray:
        return _ngram_keys(kernels.hash_words(texts), order).ravel()

    def score_block(
        block: pa.Table, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        word_hashes = kernels.hash_words(block["text"].combine_chunks())
        keys = _ngram_keys(word_hashes, order)
        counts = lookup_counts(keys.ravel()).reshape(keys.shape)
        if leave_one_out:
            _subtract_own_counts(counts, keys, word_hashes)
        del keys
        return pa.table(
            {
                "doc_id": block["doc_id"],
                **_compute_document_scores(counts, word_hashes, backoff_factor),
            }
        )

    blocks_df = tally.blocks(texts_df)
    ngrams_df = tally.explode(blocks_df, hash_ngrams)
    if leave_one_out:
        # Prune singleton n-grams, since they cannot appear in any other document.
        counts_df = tally.count_table(ngrams_df, min_count=2)
    else:
        counts_df = tally.count_table(
            tally.explode(tally.blocks(corpus.select_texts(reference_df)), hash_ngrams)
        )
    schema = "doc_id long, n_words long, n_unseen long, n_backed_off long, log10_score double"
    scores_df = tally.with_counts(
        blocks_df, tally.look_up(ngrams_df, counts_df), score_block, schema
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _ngram_keys(word_hashes: Ragged, order: int) -> np.ndarray:
    """Return a matrix whose row n holds the hash of the n-gram ending at each word, or 0 if too few words precede it.

    Row 0 is the empty n-gram, whose count is the total number of words.
    """
    positions = kernels.positions_within_rows(word_hashes.lengths)
    keys = np.full((order + 1, len(positions)), 2**63, dtype=np.uint64)
    for n in range(1, order + 1):
        keys[n] = kernels.combine_hashes(np.roll(keys[n - 1], 1), word_hashes.values)
        keys[n, positions < n - 1] = 0
    return keys


def _subtract_own_counts(
    counts: np.ndarray, keys: np.ndarray, word_hashes: Ragged
) -> None:
    """Subtract each document's own n-gram occurrences from `counts` in place."""
    counts[0] -= np.repeat(word_hashes.lengths, word_hashes.lengths)
    doc_salts = np.repeat(
        kernels.mix64(np.arange(len(word_hashes.lengths), dtype=np.uint64)),
        word_hashes.lengths,
    )
    for n in range(1, len(keys)):
        sort_indices, sorted_keys = kernels.sort_hashes(keys[n] + doc_salts)
        run_lengths = np.diff(
            np.flatnonzero(kernels.is_run_start(sorted_keys)), append=len(sort_indices)
        )
        counts[n, sort_indices] -= np.repeat(run_lengths, run_lengths)
    np.maximum(counts, 0, out=counts)


def _compute_document_scores(
    counts: np.ndarray, word_hashes: Ragged, backoff_factor: float
) -> dict[str, np.ndarray]:
    max_order = np.minimum(
        kernels.positions_within_rows(word_hashes.lengths) + 1, len(counts) - 1
    ).astype(np.int16)
    matched_order = np.zeros_like(max_order)
    relative_freq = 1 / np.maximum(counts[0], 1)
    for n in range(1, len(counts)):
        idx = np.flatnonzero((counts[n] > 0) & (max_order >= n))
        context_counts = counts[n - 1, idx - 1 if n > 1 else idx]
        matched_order[idx], relative_freq[idx] = n, counts[n, idx] / np.maximum(
            context_counts, counts[n, idx]
        )
    word_scores = np.log10(relative_freq) + (max_order - matched_order) * np.log10(
        backoff_factor
    )
    return {
        "n_words": word_hashes.lengths,
        "n_unseen": word_hashes.sums(matched_order == 0),
        "n_backed_off": word_hashes.sums(matched_order < max_order),
        "log10_score": np.array(
            [
                doc_scores.sum()
                for doc_scores in Ragged(word_scores, word_hashes.offsets)
            ]
        ),
    }
