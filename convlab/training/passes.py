"""Iterative training passes over cached examples, for models whose weights fit in a broadcast.

Each pass broadcasts the weights, computes partial sums per partition and merges them, on the executors if they are large.
Examples are not shuffled after the first pass, and several models share each pass.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.schema import HASH_WIDTH, INTERCEPT_INDEX
from convlab.training.blocks import (
    ColumnLayout,
    PackedBatch,
    pack_batch,
    presence,
    unpack_batch,
)
from convlab.workspace import get_shared_folder

WEIGHT_LIMIT_SETTING = "convlab.training.broadcastWeights"
# About 9 MB, which every task receives and returns in every pass.
DEFAULT_BROADCAST_WEIGHTS = 1_100_000

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 5_000_000
_TREE_FAN_IN = 16
# Partial sums are merged on the driver, saving a stage, as long as it receives at most this many values.
_MAX_COLLECTED_SUMS = 2**20
_WEIGHTS_PER_CHUNK = 2**15

RowTerm = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class TrainingView:
    """The features and rows of an examples table that one model trains on.

    `features` names a column of indices below `width`. `copies` is an integer sample weight, or a boolean
    row filter. `omit` is an index to exclude from each example's features, or null.
    """

    features: str = "features"
    width: int = HASH_WIDTH
    copies: Column | None = None
    omit: Column | None = None


def get_broadcast_weight_limit(spark: SparkSession) -> int:
    """Return the maximum total number of weights across the models that share a pass."""
    return int(spark.conf.get(WEIGHT_LIMIT_SETTING, str(DEFAULT_BROADCAST_WEIGHTS)))


def group_views_into_passes(
    spark: SparkSession, views: Sequence[TrainingView]
) -> list[list[int]]:
    """Split the indices of `views` into consecutive groups that are small enough to be trained together."""
    limit = get_broadcast_weight_limit(spark)
    groups = []
    for view_index, view in enumerate(views):
        if not groups or sum(views[i].width for i in groups[-1]) + view.width > limit:
            groups.append([])
        groups[-1].append(view_index)
    return groups


def select_views(
    examples: DataFrame, views: Sequence[TrainingView]
) -> tuple[DataFrame, list[ColumnLayout]]:
    """Return the rows and columns that any view needs, ready for `pack_batch`, and each view's column layout."""
    columns = {
        "label": F.col("label").cast("int"),
        **{view.features: F.col(view.features) for view in views},
    }
    layouts = []
    for view_index, view in enumerate(views):
        copies_index = next(
            i for i, candidate in enumerate(views) if candidate.copies is view.copies
        )
        copies_column = f"copies_{copies_index}"
        omitted_column = None if view.omit is None else f"omitted_{view_index}"
        if copies_column not in columns:
            columns[copies_column] = (
                F.lit(1)
                if view.copies is None
                else F.nvl(view.copies.cast("bigint"), F.lit(0))
            )
        if omitted_column:
            columns[omitted_column] = F.nvl(view.omit + 1, F.lit(0))
        layouts.append(ColumnLayout(view.features, copies_column, omitted_column))
    selected = examples.select(
        *(column.alias(name) for name, column in columns.items())
    )
    return (
        selected.filter(
            " OR ".join(sorted({f"{layout.copies} > 0" for layout in layouts}))
        ),
        layouts,
    )


def compute_task_count(
    examples: DataFrame, num_models: int = 1, max_rows: int = _MAX_ROWS_PER_TASK
) -> int:
    """Return the task count for a pass, with at most `max_rows` per task. Extra tasks are costly: each returns a model-sized result."""
    num_rows = examples.count()
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        num_cores, math.ceil(num_rows * num_models / _MIN_ROWS_PER_TASK)
    )
    return max(2, target_parallelism, math.ceil(num_rows / max_rows))


def repartition_evenly(
    examples: DataFrame, num_models: int = 1, max_rows: int = _MAX_ROWS_PER_TASK
) -> DataFrame:
    """Repartition the examples evenly, so that an oversized input file does not cause a straggler task."""
    return examples.repartition(compute_task_count(examples, num_models, max_rows))


@contextmanager
def training_set(
    examples: DataFrame, views: Sequence[TrainingView]
) -> Iterator["TrainingSet"]:
    """Pack the examples and cache them for the duration of a `with` block.

    A pass transfers one value per observed feature, so the payload is bounded by the views' widths regardless of row count.
    """
    spark = examples.sparkSession
    selected, layouts = select_views(examples, views)
    packed = _cluster_by_model_usage(
        repartition_evenly(selected, len(views)), layouts
    ).mapInArrow(_serialize_blocks, "block binary")
    blocks = packed.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    get_shared_folder(spark)
    blocks.checkpoint()
    try:
        # The first pass counts occurrences per slot, so it must treat every slot as active.
        ones = [np.ones(view.width + 1) for view in views]
        with closing(TrainingSet(spark, blocks, layouts, ones)) as initial_dataset:
            occurrences = [counts for (counts,) in initial_dataset.sums(ones, presence)]
        with closing(TrainingSet(spark, blocks, layouts, occurrences)) as dataset:
            yield dataset
    finally:
        blocks.unpersist()


class TrainingSet:
    """Cached blocks of examples, with each view's `occurrences` per slot and its number of examples.

    The blocks are an RDD because a pass is imperative work per partition, and planning a query for each
    pass would cost more than the pass. If an executor is lost, its blocks are read from their checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD[PackedBatch],
        layouts: Sequence[ColumnLayout],
        occurrences: Sequence[np.ndarray],
    ) -> None:
        self.spark = spark
        self._blocks = blocks
        self._layouts = layouts
        self.occurrences = occurrences
        self.sizes = [int(counts[0]) for counts in occurrences]
        self.widths = [len(counts) - 1 for counts in occurrences]
        # Only slots that occur in the data are sent to and from the tasks.
        self._used = spark.sparkContext.broadcast(
            [counts > 0 for counts in occurrences]
        )

    def close(self) -> None:
        self._used.destroy()

    def sums(self, weights: Sequence[np.ndarray], *terms: RowTerm) -> list[np.ndarray]:
        """Run one pass and return a matrix of sums for each view, with one row per term and one column per slot."""
        layouts = self._layouts
        broadcast_masks = self._used
        broadcast_weights = self.spark.sparkContext.broadcast(
            _compress_by_masks(weights, broadcast_masks.value)
        )

        def sum_partition(blocks: Iterator[PackedBatch]) -> Iterator[list[np.ndarray]]:
            vectors = _expand_by_masks(broadcast_weights.value, broadcast_masks.value)
            totals = [np.zeros((len(terms), len(vector))) for vector in vectors]
            for packed in blocks:
                for block, vector, matrix in zip(
                    unpack_batch(packed, layouts), vectors, totals
                ):
                    if not block.copies.any():
                        continue
                    p = block.probabilities(vector)
                    for term, total in zip(terms, matrix):
                        block.add_to(total, term(p, block.labels))
            yield _compress_by_masks(totals, broadcast_masks.value)

        try:
            if self._blocks.getNumPartitions():
                values_per_task = len(terms) * sum(
                    map(np.count_nonzero, broadcast_masks.value)
                )
                return _expand_by_masks(
                    _merge_partial_sums(
                        self._blocks.mapPartitions(sum_partition), values_per_task
                    ),
                    broadcast_masks.value,
                )
            return [np.zeros((len(terms), len(vector))) for vector in weights]
        finally:
            broadcast_weights.destroy()

    def weights_table(self, view_index: int, weights: np.ndarray) -> DataFrame:
        """Return one view's weights as (`idx`, `weight`) rows for the intercept and every observed feature."""
        return vectors_to_table(
            self.spark, self.occurrences[view_index] > 0, weight=weights
        )


def _cluster_by_model_usage(
    examples: DataFrame, layouts: Sequence[ColumnLayout]
) -> DataFrame:
    """Cluster rows used by the same models into the same blocks, so that the other models can skip those blocks."""
    sort_columns = sorted({layout.copies for layout in layouts})
    return (
        examples.sortWithinPartitions(*sort_columns)
        if len(sort_columns) > 1
        else examples
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [pickle.dumps(pack_batch(batch))]})


def _compress_by_masks(
    arrays: Sequence[np.ndarray], masks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [array.compress(mask, axis=-1) for array, mask in zip(arrays, masks)]


def _expand_by_masks(
    arrays: Sequence[np.ndarray], masks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    expanded = [
        np.zeros((*array.shape[:-1], len(mask))) for array, mask in zip(arrays, masks)
    ]
    for dense, array, mask in zip(expanded, arrays, masks):
        dense[..., np.flatnonzero(mask)] = array
    return expanded


def _merge_partial_sums(
    partial_sums: RDD[list[np.ndarray]], values_per_task: int
) -> list[np.ndarray]:
    """Sum the per-task matrices. Large ones are reduced on the executors, so the driver receives only the total."""
    num_tasks = partial_sums.getNumPartitions()
    if min(num_tasks, _TREE_FAN_IN) * values_per_task <= _MAX_COLLECTED_SUMS:
        return partial_sums.treeReduce(
            _add_elementwise, max(1, math.ceil(math.log(num_tasks, _TREE_FAN_IN)))
        )
    num_slices = min(num_tasks, partial_sums.context.defaultParallelism)

    def split_into_slices(
        matrices: list[np.ndarray],
    ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        return enumerate(
            zip(*(np.array_split(matrix, num_slices, axis=1) for matrix in matrices))
        )

    def sum_slices(slices: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
        yield reduce(_add_elementwise, slices)

    totals = (
        partial_sums.flatMap(split_into_slices)
        .partitionBy(num_slices, operator.index)
        .values()
        .mapPartitions(sum_slices)
        .collect()
    )
    return [np.hstack(slices) for slices in zip(*totals)]


def _add_elementwise(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    return [a + b for a, b in zip(left, right)]


def vectors_to_table(
    spark: SparkSession, mask: np.ndarray, **vectors: np.ndarray
) -> DataFrame:
    """Build a DataFrame with `idx` and one column per vector, for the intercept and the slots where `mask` is true."""
    slots = np.union1d([0], np.flatnonzero(mask))
    chunks = np.array_split(slots, math.ceil(len(slots) / _WEIGHTS_PER_CHUNK))
    columns = {"idx": [(chunk - 1).astype(np.int32) for chunk in chunks]}
    columns |= {
        name: [vector[chunk] for chunk in chunks] for name, vector in vectors.items()
    }
    return spark.createDataFrame(pa.table(columns)).select(
        F.inline(F.arrays_zip(*columns))
    )


def table_to_vectors(table: DataFrame, width: int, *columns: str) -> list[np.ndarray]:
    """Collect `columns` as dense vectors, inverting `vectors_to_table`. The table must have at most one row per `idx`."""
    if not table.filter(~F.col("idx").between(INTERCEPT_INDEX, width - 1)).isEmpty():
        raise ValueError(f"the saved model has weights outside the width {width}")
    arrow_table = table.select("idx", *columns).toArrow()
    slots = arrow_table["idx"].to_numpy() + 1
    return [
        np.bincount(slots, arrow_table[column].to_numpy(), width + 1).astype(float)
        for column in columns
    ]
