"""Train and apply the document quality model without shuffling text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convlab.llm import corpus, kernels
from convlab.llm.quality.network import Network, fit_network
from convlab.llm.quality.vectors import (
    N_FEATURES,
    WordVectors,
    learn_word_vectors,
    pool_features,
)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a trained network. The model is about 13 MB regardless of corpus size."""

    word_vectors: WordVectors
    network: Network


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the holdout set, a deterministic third of ids reserved for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all of `docs`, and the network on at most `max_examples` labelled documents.

    `labels` must have `doc_id` and `quality`. Examples are sampled by a hash of the id. Labels that are null,
    not 0 or 1, conflicting or without a matching document are ignored, and duplicate rows count once. Unless both
    classes are present, the model predicts a constant, which is 0.5 if there are no labels.
    """
    word_vectors = learn_word_vectors(docs)
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = (
        labels.select(corpus.doc_id(), F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select(corpus.doc_id()), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.split_batches(batches):
            features = pool_features(batch["text"], broadcast_vectors.value)
            column = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * N_FEATURES, features.ravel()
            )
            yield batch.select(["doc_id", "label"]).append_column("features", column)

    examples = corpus.select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.mapInArrow(
        extract_features, "doc_id long, label double, features array<float>"
    )
    # Reapply the limit because an id may match multiple rows.
    table = (
        examples.distinct()
        .orderBy(sample_key, "features")
        .limit(max_examples)
        .toArrow()
    )
    broadcast_vectors.destroy()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return QualityModel(
        word_vectors, fit_network(features, table["label"].to_numpy(), seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for each input row. The score is the probability of label 1, based only on the full text.

    Null, empty and blank texts are all scored as a text with no words. Rows are processed independently, so ids
    may be null or duplicated. Empty input produces an empty result.
    """
    return _score_rows(corpus.select_texts(docs), model)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows with a quality score of at least `threshold`, preserving all columns."""
    df = docs.select(F.struct("*").alias("row"), corpus.text_or_empty())
    return _score_rows(df, model).filter(F.col("score") >= threshold).select("row.*")


def _score_rows(df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the `text` column with its quality `score`."""
    broadcast_vectors = df.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.split_batches(batches):
            scores = network.probabilities(
                pool_features(batch["text"], broadcast_vectors.value)
            )
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    return df.mapInArrow(
        score_batches, StructType(list(df.drop("text").schema)).add("score", "double")
    )
