"""Small-file access on any file system that Spark can read (local, HDFS, object stores)."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON value at ``path``. Return None if the file is missing or malformed, e.g. by a partial write."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Refuse paths that are equal or nested, as overwriting one would destroy another."""
    qualified_paths = [
        resolve_path(spark, path)[1].toString().rstrip("/") + "/" for path in paths
    ]
    for index, current in enumerate(qualified_paths):
        for other in qualified_paths[:index]:
            if current.startswith(other) or other.startswith(current):
                raise ValueError(
                    f"paths must not be equal or nested: {other} and {current}"
                )
