"""Helpers for small files and listings on any Hadoop-compatible file system, such as HDFS or S3."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for code that does not know Spark's default file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder if it exists. Intended for folders created by this run."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.delete(hadoop_path, True) and file_system.exists(hadoop_path):
        raise OSError(f"cannot remove {folder}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. Raises FileExistsError if the destination already exists."""
    file_system, hadoop_path = _resolve_path(spark, destination)
    if file_system.exists(hadoop_path):
        raise FileExistsError(destination)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"cannot move {source} to {destination}")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    create_file(spark, path, json.dumps(content, indent=1).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises FileExistsError if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
