"""Shared streaming utilities: exactly-once output, state store configuration and deduplication."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from convlab.sources.outputs import Output, Version
from convlab.workspace import is_local

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SETTINGS_LOCK = threading.Lock()


def start_versioned_sink(
    stream: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, Version], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that uses `write_batch` to write each micro-batch to `output`, versioned by batch ID.

    Spark may replay the last batch after a restart. Batches that are already committed are not rewritten.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.version(batch_id):
            # The batch must still be executed so that its state is saved.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.commit(batch_id) as version:
            write_batch(batch_df, version)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with state_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", f"{output.root}/_checkpoint").start()


@contextmanager
def state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for any unset state store settings to queries started inside the block.

    By default, Spark keeps all state on the heap in 200 partitions, regardless of cluster size.
    These settings are fixed when a query first starts and persist across restarts.
    """
    num_cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up when the query starts, so only lower the partition count in local mode.
    num_partitions = (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get(_PARTITIONS_SETTING)))
    )
    defaults = {
        _STATE_STORE_SETTING: _ROCKSDB,
        _PARTITIONS_SETTING: str(num_partitions),
    }
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, regardless of how late duplicates arrive.

    On a stream, `dropDuplicates` shuffles all rows for a key to one task. Deduplicating each Arrow batch
    before the shuffle limits skew, leaving few rows even for hot keys.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
