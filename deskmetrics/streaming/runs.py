"""Build stream writers and run streaming queries."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deskmetrics.sources.folders import SharedPath, new_scratch_folder
from deskmetrics.sources.versioned import VersionedTable
from deskmetrics.streaming.feeds import Feed

# State has one entry per ticket or update, so keep it on disk unless the session overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _streaming_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily apply the streaming config to the session. Queries copy it when they start."""
    with _SETTINGS_LOCK:
        streaming_conf = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        streaming_conf["spark.sql.shuffle.partitions"] = str(partitions)
        original_conf = {key: spark.conf.get(key, None) for key in streaming_conf}
        for key, value in streaming_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def build_parquet_writer(stream: DataFrame, table_path: SharedPath) -> DataStreamWriter:
    """Build a Parquet append writer. Its commit log ensures Spark reads each row exactly once."""
    return stream.writeStream.format("parquet").option("path", str(table_path))


def build_foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with new or updated rows and the batch ID.

    After a restart, the last micro-batch may be replayed with the same batch ID.

    Each micro-batch is staged to Parquet first, so the stateful operators run exactly once no
    matter how often ``process_batch`` reads it. Staging also gives its joins accurate size
    statistics and adaptive query execution, which Spark disables within a stateful query.
    """
    spark = stream.sparkSession
    staging_dir = str(new_scratch_folder(spark, "micro-batch"))

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(staging_dir)
        process_batch(spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(stage_and_process)


def build_upsert_writer(
    stream: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregate rows into ``table``."""
    return build_foreach_batch_writer(
        stream, lambda batch_df, batch_id: table.merge(batch_df, keys, version=batch_id)
    )


def run_streams(
    feed: Feed, folder: SharedPath, every: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named queries over ``feed`` concurrently, each from its checkpoint in ``folder``.

    Without ``every``, the queries process all available data and stop. With a trigger interval such
    as ``"1 minute"``, they run until stopped. If any query fails, all are stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        with _streaming_settings(folder.spark, feed.partitions):
            for name, writer in writers.items():
                checkpoint_dir = str(folder / "checkpoints" / name)
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
