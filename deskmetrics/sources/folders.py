"""Path utilities for the cluster's shared storage, backed by the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or folder path accessible from every node in the cluster."""

    spark: SparkSession
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def listing(self) -> DataFrame:
        """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
        files = self.spark.read.load(self.uri, "binaryFile", recursiveFileLookup=True)
        return files.drop("content")

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        fs, path = self._resolve()
        _, temp_path = SharedPath(
            self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft"
        )._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.uri)

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, if the file system supports it."""
        fs, path = self._resolve()
        fs.setTimes(path, epoch_millis, -1)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskmetrics-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique scratch path under :func:`get_shared_root`."""
    return (
        get_shared_root(spark) / "deskmetrics" / f"{purpose}-{generate_unique_name()}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[SharedPath]:
    """Yield a :func:`new_scratch_folder` that is deleted on exit, for input-sized scratch data."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)


def get_warehouse_folder(spark: SparkSession) -> SharedPath:
    """Return the session's warehouse folder, for results that must outlive scratch storage."""
    return SharedPath(spark, spark.conf.get("spark.sql.warehouse.dir"))


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> SharedPath:
    """Return a job's output folder: ``output_dir`` if set, otherwise a new warehouse subfolder."""
    if output_dir:
        return SharedPath(spark, str(output_dir))
    return (
        get_warehouse_folder(spark)
        / "deskmetrics"
        / f"{job_name}-{generate_unique_name()}"
    )
