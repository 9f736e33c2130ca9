"""Files that executors write and read directly, on whatever store the cluster shares.

Spark's own readers and writers take any path; code that runs inside tasks
and handles single files goes through ``pyarrow.fs``, which needs a full URI.
:func:`qualified` resolves a path on the driver exactly as Spark would (a path
without a scheme belongs to the cluster's default file system), and
:func:`open_filesystem` turns the result into a file system inside a task.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority Spark resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def open_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a qualified URI and the path inside it; local files can be memory-mapped."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(use_mmap=True), "/" + uri[len("file:"):].lstrip("/")
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem, path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in filesystem.listStatus(hadoop_path)] if filesystem.exists(hadoop_path) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see whole or not at all; an existing file is an error."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    target, partial = jvm_path(path), jvm_path(f"{path}.{uuid.uuid4().hex}.partial")
    filesystem = target.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = filesystem.create(partial, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if filesystem.exists(target) or not filesystem.rename(partial, target):
        raise FileExistsError(path)
