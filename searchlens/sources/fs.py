"""File-system checks through Hadoop's FileSystem API, so they work on any storage Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_file(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file, complete from the moment it can be seen; False if it exists already.

    The text goes to a file of another name first, which is then renamed.
    """
    fs, target = _fs_and_path(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    target = fs.makeQualified(target)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, target, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Exception:
        fs.delete(draft, False)
        if not fs.exists(target):
            raise
        return False
    return True


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, given by its address, to a new path of the same file system, where it shows up whole."""
    fs, moved = _fs_and_path(spark, target)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(moved.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(source)), moved):
        raise OSError(f"{source} can't be moved to {target}")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, with its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()
