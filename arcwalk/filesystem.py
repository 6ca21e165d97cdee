"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not exist, creating parent directories as needed."""
    fs, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def list_folders_containing(
    spark: SparkSession, parent: str, file_pattern: str
) -> list[str]:
    """Return the sorted names of the direct subdirectories of ``parent`` with an entry matching ``file_pattern``."""
    fs, glob_path = resolve_hadoop_path(spark, f"{parent}/*/{file_pattern}")
    return sorted(
        {
            status.getPath().getParent().getName()
            for status in fs.globStatus(glob_path) or ()
        }
    )
