"""Utilities for small marker files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, which Spark readers would otherwise treat as wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty directory unless a file or directory already exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, excluding dotfiles, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(".")
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    """Create or overwrite a small JSON file with the same guarantees as `write_bytes`."""
    write_bytes(spark, path, json.dumps(dict(content)).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file by renaming a temp file, so a crash leaves either the old or the new content."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Bypass Hadoop's checksum sidecar file, since two files cannot be renamed atomically.
        file_system = file_system.getRawFileSystem()
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        target_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(content))
    _put_in_place(spark, file_system, temp_path, target_path)


class ManagedFolder:
    """A new, randomly named directory under `parent`. This module can only delete directories created this way."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._target = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._file_system.deleteOnExit(self._target)


def _put_in_place(spark: SparkSession, file_system, draft, target) -> None:
    """Rename `draft` to `target`, overwriting any existing file.

    A plain rename overwrites on local disk. File systems that reject it need the explicit `OVERWRITE` option.
    """
    if file_system.rename(draft, target):
        return
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(draft, target, rename_options)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`. PySpark has no public API for them."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
