"""Read and write Parquet folders and small files on any file system that Spark can access.

This module never overwrites or deletes data: writing to an existing path raises an error.
"""

import copy
import math
import uuid
from collections.abc import Sequence
from contextlib import suppress
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id

from celltrail.functions.columns import quote_identifier, quote_identifiers
from celltrail.operators.frames import union_all

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Feeds compress so well that sorting their rows in a task takes over ten times their on-disk size.
MAX_SPLIT_BYTES = 16 * 2**20
MAX_TASK_ROWS = 2_000_000
# Tasks sharing a split get chunks of this many rows round-robin, so an update's two images usually stay together.
RUN_ROWS = 1000


def child(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([folder.rstrip("/"), *parts])


def read_in_small_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, limiting each task to about ``MAX_SPLIT_BYTES`` or ``MAX_TASK_ROWS``.

    A full-row aggregation sorts each task's entire input, so split size determines task memory. Spark takes
    the split size from the session that opened the files, so a cloned session opens them and shares them
    through a global temp view. This leaves the caller's settings and other tables unaffected.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= MAX_SPLIT_BYTES
    ):
        return _read_with_shared_row_groups(spark, path)
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        # A later getOrCreate can leave cluster settings in a session, where they have no effect and cannot be set.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    reader_session.conf.set(SPLIT_SETTING, MAX_SPLIT_BYTES)
    view_name = f"splits_{uuid.uuid4().hex}"
    _read_with_shared_row_groups(reader_session, path).createGlobalTempView(view_name)
    try:
        return spark.table(
            quote_identifier(spark.conf.get("spark.sql.globalTempDatabase"), view_name)
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*quote_identifiers(df.columns))
    )


def _read_with_shared_row_groups(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, using several tasks per split if any split exceeds ``MAX_TASK_ROWS``.

    Spark never divides a row group, regardless of split size. Rows per split are therefore counted eagerly, which
    reads no columns. Each task sharing a split then scans all of it and filters to its own shard by row index.
    """
    df = spark.read.parquet(path)
    if Location(spark, path).size() <= MAX_SPLIT_BYTES:
        return df
    (max_split_rows,) = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    if max_split_rows is None or max_split_rows <= MAX_TASK_ROWS:
        return df
    num_shards = math.ceil(max_split_rows / MAX_TASK_ROWS)
    chunk_id = floor(df.metadataColumn("_metadata")["row_index"] / RUN_ROWS)
    return union_all(
        df.filter(chunk_id % num_shards == shard).select(*quote_identifiers(df.columns))
        for shard in range(num_shards)
    )


class Location:
    """A file system path, accessed with the same Hadoop configuration that the session uses for data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, *parts: str) -> Self:
        """Return the location of a path under this folder."""
        return self._suffixed("/" + "/".join(parts))

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size of all files in bytes. As in Spark's readers, the path may be a glob pattern."""
        matches = self._system.globStatus(self._path) or ()
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: Self) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 text file (see ``create``)."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self._suffixed(f".{uuid.uuid4().hex}.unfinished")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def _suffixed(self, suffix: str) -> Self:
        location = copy.copy(self)
        location.path, location._path = self.path + suffix, self._path.suffix(suffix)
        return location
