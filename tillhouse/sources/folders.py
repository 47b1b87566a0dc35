"""File system helpers for the warehouse that work on any storage Spark can read."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BatchLimit:
    """Per-micro-batch input limit: ``files`` if set, otherwise ``size`` in bytes. The rest goes to later batches."""

    files: int | None = None
    size: int | None = None


NO_LIMIT = BatchLimit()


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, limit: BatchLimit = NO_LIMIT
) -> DataStreamReader:
    """Build a stream reader that picks up every new file in a folder, regardless of age.

    By default Spark ignores files a week older than the newest, which would skip backfills with preserved timestamps.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    if limit.files:
        return reader.option("maxFilesPerTrigger", limit.files)
    return reader.option("maxBytesPerTrigger", limit.size) if limit.size else reader


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, or return an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        # Fetch a single "{path,path,...}" string, since one JVM call per entry takes seconds for thousands of entries.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(
            rf"/{re.escape(self._path(folder).getName())}/([^/,]+)[,}}]", listing
        )

    def hidden_files(self, folder: str) -> Iterator[str]:
        """Yield non-empty files under ``folder`` that Spark ignores because a path component starts with _ or a dot."""
        while self._fs.globStatus(self._path(f"{folder}/*")):
            for hidden_entry in self._fs.globStatus(self._path(f"{folder}/[_.]*")):
                files = self._fs.listFiles(hidden_entry.getPath(), True)
                while files.hasNext():
                    if (file := files.next()).getLen():
                        yield file.getPath().toString()
            folder = f"{folder}/*"

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def publish(self, staging_path: str, target_path: str) -> None:
        """Atomically rename a completed staging folder to its target path, so readers never see partial output."""
        self.make_folder(target_path.rpartition("/")[0])
        if self.exists(target_path) or not self._fs.rename(
            self._path(staging_path), self._path(target_path)
        ):
            raise OSError(
                f"Could not publish {staging_path} as {target_path}; is a second job writing to the same table?"
            )


def sanitize_table_name(name: str) -> str:
    """Convert an untrusted table name to a safe folder or catalog name.

    Plain lowercase identifiers are returned unchanged. Any other name is slugified and given a hash suffix, which
    prevents path traversal and collisions between names that differ only in case or punctuation.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:60]
    return f"t_{slug}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"
