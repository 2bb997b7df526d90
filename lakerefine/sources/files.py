"""File system operations missing from the DataFrame API, for any Hadoop-compatible URI."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

TASK_BYTES = 16 * 2**20
"""Target bytes of Parquet data per sort task. Rows are about ten times larger in memory."""


def digest(*values: str) -> str:
    """Return a short hash of the given strings that is safe to use in file and table names."""
    return hashlib.sha256("\0".join(values).encode()).hexdigest()[:32]


def list_files(
    spark: SparkSession, pattern: str, partition_fields: Sequence[StructField] = ()
) -> DataFrame:
    """List each data file's ``path``, ``length`` and partition values without opening it."""
    schema = StructType([*StructType.fromDDL(_BINARY_FILE_SCHEMA), *partition_fields])
    return spark.read.load(pattern, format="binaryFile", schema=schema).drop("content")


@contextmanager
def packed_by_size(spark: SparkSession) -> Iterator[None]:
    """Lower the file open cost to balance tasks by actual file size, unless already configured.

    By default Spark adds 4 MB per file, so the largest of many small files end up in the same task.
    If that task writes them as a single file, the skew grows with every rewrite.
    """
    with _temporary_conf_default(spark, OPEN_COST_SETTING, "128k"):
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Limit input splits to a size that a task can sort in memory, unless already configured."""
    with _temporary_conf_default(spark, MAX_PARTITION_BYTES_SETTING, str(TASK_BYTES)):
        yield


@contextmanager
def written_as_they_come(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, if unset, so tasks writing one partition skip sorting by it."""
    # Spark falls back to sorting as soon as this many files are open.
    with _temporary_conf_default(spark, WRITERS_SETTING, "2"):
        yield


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@dataclass(frozen=True)
class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def system(self) -> JavaObject:
        """The Hadoop ``FileSystem``, configured with the session's endpoints and credentials."""
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.getName()

    @cached_property
    def qualified_uri(self) -> str:
        """The URI with its scheme and an absolute path."""
        return self.system.makeQualified(self.path).toString()

    @cached_property
    def parent(self) -> Location:
        return Location(
            self.spark, self.system.makeQualified(self.path).getParent().toString()
        )

    def exists(self) -> bool:
        return self.system.exists(self.path)

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self.system.createNewFile(self.path)

    def move_to(self, target: Location) -> None:
        if not self.system.rename(self.path, target.path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        with closing(self.system.open(self.path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        with closing(self.system.create(self.path)) as stream:
            stream.write(text.encode())

    def count_matches(self, pattern: str) -> int:
        """Count the entries under this directory that match a glob pattern."""
        return len(self._glob(pattern))

    def matches(self, pattern: str) -> list[Location]:
        """Return the entries that match a glob pattern, sorted by path."""
        uris = sorted(status.getPath().toString() for status in self._glob(pattern))
        return [Location(self.spark, uri) for uri in uris]

    def newest_match(self, pattern: str) -> Location | None:
        """Return the most recently modified entry that matches a glob pattern, if any."""
        latest = max(
            self._glob(pattern), key=lambda s: s.getModificationTime(), default=None
        )
        return (
            None
            if latest is None
            else Location(self.spark, latest.getPath().toString())
        )

    def _glob(self, pattern: str) -> JavaObject:
        return self.system.globStatus((self / pattern).path)
