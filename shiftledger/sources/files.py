"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


class ManagedFolders:
    """Tracks the folders created by a job and restricts deletion to those folders."""

    def __init__(self) -> None:
        self._parents: dict[str, str] = {}

    def new(self, parent: str, prefix: str) -> str:
        """Register and return a unique path under `parent` for the caller to write to."""
        name = prefix + uuid.uuid4().hex
        self._parents[name] = parent
        return f"{parent}/{name}"

    def remove(self, spark: SparkSession, name: str) -> bool:
        """Delete a managed folder `<name>` or subfolder `<name>/<part>`. Return False if it is not managed."""
        parent = self._parents.get(name.partition("/")[0])
        if parent is None or ".." in name.split("/"):
            return False
        file_system, hadoop_path = _get_filesystem_and_path(spark, f"{parent}/{name}")
        file_system.delete(hadoop_path, True)
        return True

    def remove_all(self, spark: SparkSession) -> None:
        """Delete all managed folders."""
        for name in list(self._parents):
            self.remove(spark, name)
            del self._parents[name]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    return exists_unmodified_since(spark, path, math.inf)


def exists_unmodified_since(spark: SparkSession, path: str, as_of: float) -> bool:
    """Return whether `path` exists and has not been modified since the Unix timestamp `as_of`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    return (
        as_of == math.inf
        or file_system.getFileStatus(hadoop_path).getModificationTime() <= 1000 * as_of
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching `pattern`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file matching `pattern`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getLen() for status in file_system.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and host that Spark would use."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read the `name` and binary `content` of files in `folder` whose names match `pattern`.

    Filtering on `name` prunes files before reading. Empty files yield no row, so check against the expected files.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_name AS name", "content")


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's binary `content` to the file `name` in `folder`, from the executors.

    Each file is written to a hidden temporary path and then renamed, so failed or retried tasks never
    expose partial files to readers.
    """
    make_folder(files_df.sparkSession, folder)
    uri = qualify_path(files_df.sparkSession, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df.select("name", "content").mapInArrow(
        write_partition, "name STRING"
    ).write.format("noop").mode("append").save()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
