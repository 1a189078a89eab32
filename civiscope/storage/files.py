"""File utilities for any Hadoop-compatible file system, resolved from the path."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def name_of(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_path(spark, source)
    if not file_system.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *resolve_path(spark, source), *resolve_path(spark, target), False, hadoop_conf
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_parts(spark, path, [text])


def write_parts(spark: SparkSession, path: str, parts: Iterable[str]) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        for part in parts:
            stream.write(part.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
