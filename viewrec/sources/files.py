"""Utilities for small files and folder listings on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    location = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, location = _get_fs_and_path(spark, path)
    return file_system.exists(location)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, location = _get_fs_and_path(spark, path)
    stream = file_system.open(location)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, overwrite: bool = True
) -> None:
    """Write a small JSON document to a hidden temporary file, then rename it so readers never see a partial write."""
    content = json.dumps(document, indent=2, allow_nan=False).encode()
    file_system, location = _get_fs_and_path(spark, path)
    if not overwrite and file_system.exists(location):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.getParent().toString()}/.draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, location):
        if not overwrite:
            raise FileExistsError(path)
        _rename_with_overwrite(spark, temp_path, location)


def _rename_with_overwrite(spark: SparkSession, draft, location) -> None:
    """Overwrite a file on file systems such as HDFS, where a plain rename fails if the target exists."""
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    context_class.getFileContext(
        location.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(draft, location, options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. The target must not already exist."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_names(
    spark: SparkSession, folder: str, pattern: str = "*", last: int | None = None
) -> list[str]:
    """List the names in `folder` that match a glob pattern, in ascending order. `last` keeps only the last N."""
    file_system, location = _get_fs_and_path(spark, f"{folder}/{pattern}")
    entries = file_system.globStatus(location) or []
    count = len(entries)
    start = 0 if last is None else max(0, count - last)
    return [entries[index].getPath().getName() for index in range(start, count)]


def get_folder_size(spark: SparkSession, folder: str) -> int | None:
    """Return the total size in bytes of the files under `folder`, or None if it does not exist."""
    file_system, location = _get_fs_and_path(spark, folder)
    return (
        file_system.getContentSummary(location).getLength()
        if file_system.exists(location)
        else None
    )


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    file_system, location = _get_fs_and_path(spark, path)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return path


@contextmanager
def transient_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the `with` block exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    file_system, location = _get_fs_and_path(spark, path)
    file_system.mkdirs(location)
    try:
        yield path
    finally:
        file_system.delete(location, True)
