"""Files of a data folder, through the file system that Spark itself uses for its path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()), name


def exists(spark: SparkSession, path: str) -> bool:
    files, name = _opened(spark, path)
    return files.exists(name)


def is_file(spark: SparkSession, path: str) -> bool:
    files, name = _opened(spark, path)
    return files.exists(name) and files.getFileStatus(name).isFile()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    files, name = _opened(spark, pattern)
    return sorted(x.getPath().toString() for x in files.globStatus(name) or [])


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to the path ``target``, whose folder is made if need be."""
    files, name = _opened(spark, path)
    moved = spark._jvm.org.apache.hadoop.fs.Path(target)
    files.mkdirs(moved.getParent())
    if not files.rename(name, moved):
        raise OSError(f"could not move {path} to {target}")


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted, without hidden ones; none if the folder does not exist."""
    files, name = _opened(spark, folder)
    found = [x.getPath().getName() for x in files.listStatus(name)] if files.exists(name) else []
    return sorted(x for x in found if not x.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    files, name = _opened(spark, path)
    stream = files.open(name)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    files, name = _opened(spark, path)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(name.getParent(), f".{uuid.uuid4().hex}")
    stream = files.create(hidden)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(hidden, name):
        raise OSError(f"could not write {path}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made itself."""
    files, name = _opened(spark, path)
    files.delete(name, True)
