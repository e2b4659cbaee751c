"""Hadoop FileSystem helpers for paths on HDFS, object stores or local disk."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob_status(spark, folder, pattern)) > 0


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match ``pattern``."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def move_into(spark: SparkSession, paths: list[str], folder: str) -> None:
    file_system, target = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(target)
    for path in paths:
        source = resolve_hadoop_path(spark, path)[1]
        if not file_system.rename(
            source, resolve_hadoop_path(spark, f"{folder}/{source.getName()}")[1]
        ):
            raise OSError(f"could not move {path} into {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str, default: str) -> str:
    """Return the contents of a small file, or ``default`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return default
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a success marker to ``folder``. Readers ignore unmarked folders left by interrupted writes."""
    if not is_complete(spark, folder):
        write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def list_complete_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the folders under ``folder`` that match ``pattern`` and have a success marker."""
    return [
        path.removesuffix(f"/{_SUCCESS_MARKER}")
        for path in glob(spark, folder, f"{pattern}/{_SUCCESS_MARKER}")
    ]
