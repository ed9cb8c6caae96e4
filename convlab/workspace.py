"""Shared storage, accessible from every cluster node, for checkpoints and job output with no explicit path."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from convlab import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups let many tasks read one file, and small pages let predicate pushdown skip most of a sorted file.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.row.count.limit": 2**11,
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="convlab-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the `with` block. Partitions lost by an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def store(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which allows column pruning and parallel reads of a large partition."""
    return _write_and_reload(frame, new_output_path(frame.sparkSession, "table"))


def union_in_single_scan(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same schema in one scan. Each must be an unmodified result of `store` or a `Materializer`.

    A regular union has one scan per table, and each scan takes several MB of driver memory whenever a query starts.
    """
    folders = sorted(
        {
            unquote(file.rpartition("/")[0])
            for table in tables
            for file in table.inputFiles()
        }
    )
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*folders)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary folder that is deleted on exit."""
    temp_folder = new_output_path(spark, "scratch")
    try:
        yield temp_folder
    finally:
        file_system, path = files.resolve(spark, temp_folder)
        file_system.delete(path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `store` whose tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda frame: _write_and_reload(
            frame, f"{folder}/{uuid.uuid4().hex[:12]}"
        )


@contextmanager
def scratch_copy(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `frame` that is deleted on exit."""
    with scratch(frame.sparkSession) as materializer:
        yield materializer(frame)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config option and restore its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def fixed_plans(spark: SparkSession, tasks: float) -> Iterator[None]:
    """Temporarily disable adaptive query execution and use `tasks` shuffle partitions, or enough for all cores.

    This suits jobs with many steps of known size that handle key skew themselves. Replanning after every
    stage would only fill driver memory with plan versions and threads.
    """
    min_partitions = min(
        int(spark.conf.get(_PARTITIONS_SETTING)),
        2 * spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(min_partitions, math.ceil(tasks))
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, _PARTITIONS_SETTING, str(num_partitions)
    ):
        yield


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet and read it back. Its shuffle files are freed without waiting for garbage collection."""
    spark = frame.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
