"""Write web pages to WARC archives and read selected records back through an index.

Each task writes its own archive files and emits the offset, length, URL and digest of every
record. This index is stored as Parquet and can be filtered like any table. The selected byte ranges
are sorted and nearby ranges are coalesced into one read, so archives are never scanned.

An archive is moved to its final name only once complete, and only successful tasks commit to the
index, so retries after executor loss are safe. Tasks access storage through PyArrow filesystems.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskmetrics.llm.tables import read_table
from deskmetrics.llm.text import null_to_empty
from deskmetrics.llm.warc_records import decode_record, encode_page
from deskmetrics.operators.joins import lookup
from deskmetrics.operators.sizing import get_shuffle_partitions
from deskmetrics.sources.folders import SharedPath, resolve_output_folder
from deskmetrics.sources.sinks import materialize, read_with_schema_of

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 2**30
# A coalesced read spans gaps up to MAX_GAP_BYTES and stops growing at MAX_READ_BYTES. Archives are
# also partitioned into ranges of MAX_READ_BYTES that separate tasks can read.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

INDEX_SCHEMA = (
    "file string, offset long, length long, url string, digest string, page_id long, "
    "record_type string"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, revisits string, "
    "payload binary"
)
_MAX_ARCHIVE_RECORDS = 100_000


def write_archives(
    pages: DataFrame,
    folder: SharedPath,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row to ``folder`` and return the index, which must not exist yet.

    ``pages`` needs an integer ``page_id``, ``url`` and ``html``; other columns are ignored.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits. Records are dated ``captured_at`` (default now).

    Null HTML gives an empty payload, and a null URL an empty target URI. A page with a null id is
    always a response. Duplicate rows are each written with the same record id. Empty input gives
    an empty index.
    """
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    digests = materialize(hashed_pages.drop("payload"))
    originals = materialize(
        digests.where(
            col("page_id").isNotNull() & (col("payload_bytes") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = col("page_id") != col("original.page_id")
    pages_to_write = lookup(
        hashed_pages, originals, ["digest"], skew_from=digests
    ).withColumns(
        {
            "payload": when(is_revisit, None).otherwise(col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )
    uri = (folder / "archives").qualified()
    schema = _ddl_to_arrow_schema(INDEX_SCHEMA)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_row_dicts(batches)
        for first_page in page_iter:
            entries = write_archive(
                chain([first_page], page_iter), uri, date, max_archive_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    index = pages_to_write.mapInArrow(write_partition, INDEX_SCHEMA)
    index.write.parquet(str(folder / "index"))
    return read_with_schema_of(index, folder / "index")


def write_archive(
    pages: Iterator[dict], uri: str, date: str, max_bytes: int
) -> list[dict]:
    """Write pages until one archive is full and return their index entries. Runs on executors."""
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha256()
    entries = []
    offset = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for page in pages:
            member = encode_page(page, date)
            archive.write(member)
            content_hash.update(member)
            entry = {name: page[name] for name in ("url", "digest", "page_id")}
            record_type = "revisit" if page["original"] else "response"
            entries.append(
                entry
                | {"offset": offset, "length": len(member), "record_type": record_type}
            )
            offset += len(member)
            if offset >= max_bytes or len(entries) == _MAX_ARCHIVE_RECORDS:
                break
    # Archives are content-addressed, so a retry can only overwrite one with identical bytes.
    name = f"{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{folder}/{name}")
    return [entry | {"file": name} for entry in entries]


def read_index(folder: SharedPath) -> DataFrame:
    """Read the index that :func:`write_archives` wrote to ``folder``."""
    return folder.spark.read.schema(INDEX_SCHEMA).parquet(str(folder / "index"))


def read_records(index_entries: DataFrame, folder: SharedPath) -> DataFrame:
    """Read the WARC record referenced by each row of ``index_entries``.

    A revisit has a null ``payload``, and ``revisits`` holds the ``record_id`` of its response. URLs
    are returned as stored, percent-encoded where needed. A corrupt record fails the job.
    """
    uri = (folder / "archives").qualified()
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, archive_dir = _resolve_filesystem(uri)
        for group in coalesce_reads(_iter_row_dicts(batches)):
            start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
            with fs.open_input_file(f"{archive_dir}/{group[0]['file']}") as archive:
                data = archive.read_at(end - start, start)
            ranges = ((entry["offset"] - start, entry["length"]) for entry in group)
            records = [
                decode_record(data[offset : offset + length])
                for offset, length in ranges
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    # Set the partition count explicitly, or AQE would coalesce this narrow table's partitions.
    return (
        index_entries.select("file", "offset", "length")
        .repartition(
            get_shuffle_partitions(folder.spark),
            "file",
            expr(f"offset div {MAX_READ_BYTES}"),
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def coalesce_reads(
    entries: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[dict]]:
    """Group index entries, sorted by file and offset, so each group needs a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and report each resolved payload's size and digest."""
    folder = resolve_output_folder(spark, output_dir, "archive_round_trip")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    payload_summary = struct(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    records = read_records(index, folder).withColumn("own", payload_summary)
    records = materialize(records.select("record_id", "record_type", "revisits", "own"))
    responses = (
        records.where("record_type = 'response'").select("record_id", "own").distinct()
    )
    resolved_summary = coalesce("response", "own")
    return lookup(records, responses.toDF("revisits", "response"), ["revisits"]).select(
        "own.page_id",
        resolved_summary["payload_bytes"].alias("payload_bytes"),
        resolved_summary["payload_digest"].alias("payload_digest"),
        "record_type",
        col("response.page_id").alias("refers_to"),
    )
