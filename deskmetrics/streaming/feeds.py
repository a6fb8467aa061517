"""Read Parquet tables as streaming sources."""

import json
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from deskmetrics.operators.sizing import get_shuffle_partitions
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.sinks import append_new_rows, read_with_schema_of
from deskmetrics.sources.tables import DeskCatalog

REPLAY_BATCHES = 3
MAX_FILES_PER_TASK = 4


class FeedChangedError(RuntimeError):
    """A source file was modified after ingestion, so its new rows cannot be identified."""


@dataclass(frozen=True)
class Feed:
    """A table as a streaming DataFrame in arrival order (``stream``) and a snapshot (``so_far``)."""

    stream: DataFrame
    so_far: DataFrame
    partitions: int


def open_feed(
    catalog: DeskCatalog,
    table_name: str,
    folder: SharedPath,
    num_batches: int = REPLAY_BATCHES,
) -> Feed:
    """Open a table as a feed of about ``num_batches`` micro-batches, or more if it is large.

    Files are streamed in place, including any added to the source folder later. If the first run
    finds too few files for its batches, it splits them into ordered chunks under ``folder`` and
    replays those instead. New rows must arrive in new files: a restart raises
    :class:`FeedChangedError` if an existing file has been modified.
    """
    spark = catalog.spark
    snapshot_df = catalog.read(table_name)
    source = SharedPath(spark, catalog.path(table_name))
    feed_dir = folder / "feeds" / table_name
    _check_files_unchanged(source, feed_dir)
    files = [path.rpartition("/")[2] for path in snapshot_df.inputFiles()]
    manifest = feed_dir / "replayed.json"
    if not manifest.exists():
        files_to_replay = files if len(files) < max(num_batches, 2) else []
        if files_to_replay:
            _split_into_files(snapshot_df, feed_dir / "pieces", num_batches)
        manifest.create_text(json.dumps(files_to_replay))
    replayed_files = json.loads(manifest.read_text())

    def read_stream(path: SharedPath, num_files: int) -> DataFrame:
        max_files = MAX_FILES_PER_TASK * get_shuffle_partitions(spark)
        files_per_batch = (
            min(math.ceil(num_files / num_batches), max_files) or max_files
        )
        # The default maxFileAge would skip files written over a week before they are moved in.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(snapshot_df.schema).parquet(str(path))

    num_chunks = len(_list_data_files(feed_dir / "pieces"))
    can_grow = source.is_folder()
    streams = [read_stream(feed_dir / "pieces", num_chunks)] if replayed_files else []
    if can_grow:
        source_stream = read_stream(source, len(set(files) - set(replayed_files)))
        streams.append(
            source_stream.filter(~col("_metadata.file_name").isin(replayed_files))
        )

    # Each partition opens a state store per micro-batch, so size the partition count to the data.
    # The count is fixed after the first run, so a feed that can grow uses the session setting.
    configured_partitions = can_grow and spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    partitions = int(
        configured_partitions
        or max(spark.sparkContext.defaultParallelism, num_chunks // num_batches)
    )
    return Feed(reduce(DataFrame.union, streams), snapshot_df, partitions)


def _check_files_unchanged(source: SharedPath, feed_dir: SharedPath) -> None:
    """Check file sizes and modification times against previous runs, and record new files."""
    current_files = source.listing()
    if (feed_dir / "files").exists():
        known_files = read_with_schema_of(current_files, feed_dir / "files")
        modified_file = (
            current_files.join(known_files, "path", "left_semi")
            .subtract(known_files)
            .first()
        )
        if modified_file:
            raise FeedChangedError(
                f"{modified_file.path} has changed; run the job into a new output folder"
            )
    append_new_rows(current_files, feed_dir, "files", "path")


def _list_data_files(folder: SharedPath) -> list[str]:
    return [file for file in folder.names() if file.endswith(".parquet")]


def _split_into_files(df: DataFrame, chunks_dir: SharedPath, num_batches: int) -> None:
    """Split ``df`` into about two or more files per batch, in order and without a shuffle."""
    # Target one file fewer to allow for the empty file that Spark's first task may write.
    rows_per_file = math.ceil(df.count() / (2 * num_batches - 1))
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
        str(chunks_dir)
    )
    # The file source orders by modification time. Reset it, as the chunks were written in parallel.
    now = int(time.time())
    for age_seconds, file in enumerate(reversed(_list_data_files(chunks_dir))):
        (chunks_dir / file).set_modified((now - age_seconds) * 1000)


def deduplicate_stream(
    stream: DataFrame, key: str, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``. Rows with the same key must be identical.

    By default, keys stay in the on-disk state store indefinitely. ``forget_after``, such as
    ``"30 days"``, sets a watermark that bounds this state. The watermark uses processing time, so
    no row is dropped as late, but a duplicate that arrives more than ``forget_after`` after the
    original may be emitted again.
    """

    # Streaming deduplication has no map-side partial aggregation. Without this step, all duplicates
    # of a hot key would be shuffled to a single task.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduped_df = stream.mapInArrow(
        deduplicate_arrow_batches, stream.schema.toNullable()
    )
    if forget_after is None:
        return locally_deduped_df.dropDuplicates([key])
    return (
        locally_deduped_df.withColumn("arrived_at", current_timestamp())
        .withWatermark("arrived_at", forget_after)
        .dropDuplicatesWithinWatermark([key])
        .drop("arrived_at")
    )
