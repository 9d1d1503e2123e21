"""Small file-system helpers over the Hadoop API, so remote paths work too."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def path_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and hold the whole output of a write, which Spark marks with ``_SUCCESS``."""
    fs, hpath = _fs_and_path(spark, f"{pattern}/_SUCCESS")
    return [str(status.getPath().getParent().toString()) for status in fs.globStatus(hpath) or []]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself (callers guarantee ownership)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
