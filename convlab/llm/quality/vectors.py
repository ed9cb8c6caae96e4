"""Learn word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per document.

Each word has a fixed sparse random index vector. Its context vector is the sum of its neighbours' index vectors
across the corpus, so words that occur in similar contexts get similar vectors. The sums are integers and do not
depend on how the corpus is partitioned. The most frequent words in the corpus get dedicated embedding rows.
Out-of-vocabulary (OOV) words are hashed into shared rows, which bounds the table size regardless of the number
of distinct words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.llm import corpus, kernels

VOCABULARY_ROWS = 2**15
OOV_ROWS = 2**15
EMBEDDING_ROWS = OOV_ROWS + VOCABULARY_ROWS
DIMENSIONS = 48
N_FEATURES = 2 * DIMENSIONS + 3

_NONZEROS = 4
_SEED = 0
_WORD_COUNT_BATCH_BYTES = 2**22
_PUNCTUATION = string.punctuation.encode()
# Each run of letters, digits, punctuation or line feeds is a separate word. Case is preserved.
_BYTE_CLASSES = bytes(
    (
        4
        if byte == 10
        else (
            3
            if byte in _PUNCTUATION
            else 2 if 48 <= byte <= 57 else byte not in kernels.WHITESPACE
        )
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class WordVectors:
    """A word embedding table. `context` holds `EMBEDDING_ROWS` unit-length context vectors.

    `vocabulary` holds the hashes of the words with dedicated rows, in row order.
    """

    vocabulary: np.ndarray
    context: np.ndarray

    @cached_property
    def index(self) -> np.ndarray:
        """The unit-length index vectors. They are regenerated from the seed, so they need not be broadcast."""
        index = np.zeros((EMBEDDING_ROWS, DIMENSIONS), dtype=np.float32)
        for dimension, sign in zip(*_build_index_vectors()):
            index[np.arange(EMBEDDING_ROWS), dimension] = sign / _NONZEROS**0.5
        return index

    @property
    def table(self) -> np.ndarray:
        return self.of(np.arange(EMBEDDING_ROWS))

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated index and context vectors for the given rows."""
        return np.hstack([self.index[rows], self.context[rows]])


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Build the vocabulary from word counts over all of `docs`, then accumulate the context vectors."""
    vocabulary = _find_frequent_words(docs)
    vector_cols = [f"d{i}" for i in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions, signs = _build_index_vectors()
        sums = np.zeros(EMBEDDING_ROWS * DIMENSIONS, dtype=np.int64)
        for batch in kernels.split_batches(batches):
            words = _words(batch["text"])
            rows = _lookup_embedding_rows(words.values, vocabulary)
            right_positions = np.flatnonzero(
                kernels.positions_within_rows(words.lengths)
            )
            left = rows[right_positions - 1]
            right = rows[right_positions]
            # Rotate the right neighbour's index vector to distinguish left from right context.
            for word, neighbour, shift in ((right, left, 0), (left, right, 1)):
                for dimension, sign in zip((dimensions + shift) % DIMENSIONS, signs):
                    np.add.at(
                        sums, word * DIMENSIONS + dimension[neighbour], sign[neighbour]
                    )
        table = sums.reshape(EMBEDDING_ROWS, DIMENSIONS)
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *table[nonzero_rows].T], ["word", *vector_cols]
        )

    partial_sums = (
        corpus.select_texts(docs)
        .select("text")
        .mapInArrow(
            sum_contexts, ", ".join(f"{n} long" for n in ["word", *vector_cols])
        )
    )
    totals = (
        partial_sums.groupBy("word")
        .agg(*(F.sum(name).cast("float").alias(name) for name in vector_cols))
        .toArrow()
    )
    context = np.zeros((EMBEDDING_ROWS, DIMENSIONS), dtype=np.float32)
    for dimension, name in enumerate(vector_cols):
        context[totals["word"].to_numpy(), dimension] = totals[name].to_numpy()
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)
    return WordVectors(vocabulary, context)


def pool_features(texts: pa.Array, word_vectors: WordVectors) -> np.ndarray:
    """Compute `N_FEATURES` features per text: the mean-pooled word vectors plus length and repetition statistics.

    The statistics capture what mean pooling loses: log word count, distinct word ratio and duplicate trigram ratio.
    """
    features = np.zeros((len(texts), N_FEATURES), dtype=np.float32)
    all_words = _words(texts)
    all_rows = kernels.Ragged(
        _lookup_embedding_rows(all_words.values, word_vectors.vocabulary),
        all_words.offsets,
    )
    for feature_row, words, word_rows in zip(features, all_words, all_rows):
        if len(words):
            rows, counts = np.unique(word_rows, return_counts=True)
            distinct_count = np.count_nonzero(kernels.is_run_start(np.sort(words)))
            trigrams = np.sort(words[:-2] * 5 + words[1:-1] * 3 + words[2:])
            feature_row[:-3] = (
                counts.astype(np.float32) @ word_vectors.of(rows) / len(words)
            )
            feature_row[-3:] = (
                np.log(len(words)),
                distinct_count / len(words),
                np.sum(trigrams[1:] == trigrams[:-1]) / len(words),
            )
    return features


def _find_frequent_words(docs: DataFrame) -> np.ndarray:
    """Return the hashes of the `VOCABULARY_ROWS` most frequent words by exact count, breaking ties by hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.split_batches(batches, _WORD_COUNT_BATCH_BYTES):
            words, counts = np.unique(_words(batch["text"]).values, return_counts=True)
            yield pa.record_batch([words.view(np.int64), counts], ["word", "count"])

    partial_counts = (
        corpus.select_texts(docs)
        .select("text")
        .mapInArrow(count_words, "word long, count long")
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return (
        totals.orderBy(F.desc("count"), "word")
        .limit(VOCABULARY_ROWS)
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )


def _words(texts: pa.Array) -> kernels.Ragged:
    return kernels.hash_words(texts, _BYTE_CLASSES, lower=False)


def _lookup_embedding_rows(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    vocab_indices = (
        pc.index_in(pa.array(hashes), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    return np.where(
        vocab_indices >= 0,
        OOV_ROWS + vocab_indices,
        (hashes & (OOV_ROWS - 1)).view(np.int64),
    )


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of each index vector's nonzero entries, one entry per band of dimensions."""
    rng = np.random.default_rng(_SEED)
    band_width = DIMENSIONS // _NONZEROS
    dimensions = (
        rng.integers(band_width, size=(_NONZEROS, EMBEDDING_ROWS))
        + band_width * np.arange(_NONZEROS)[:, None]
    )
    return dimensions, 2 * rng.integers(2, size=(_NONZEROS, EMBEDDING_ROWS)) - 1
