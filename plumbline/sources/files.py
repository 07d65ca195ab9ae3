"""I/O for small files, such as reports and commit markers, on any Hadoop-compatible filesystem."""

from __future__ import annotations

import json
import logging
import re
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_CHUNK_BYTES = 4 << 20


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its filesystem scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = True
) -> None:
    """Write a file, creating parent directories. Fails if it exists and ``replace`` is false."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[offset : offset + _CHUNK_BYTES])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file's contents. Raises ``OSError`` if it is missing or fails checksum validation."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
        try:
            return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
        finally:
            stream.close()
    except (Py4JJavaError, CapturedException) as error:
        raise OSError(f"cannot read {path}") from error


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    write_text(spark, path, json.dumps(record, ensure_ascii=False, indent=2))


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record. A partially written file fails to parse and raises ``ValueError``."""
    return json.loads(read_bytes(spark, path))


def try_read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON record, or return None if it is missing, unreadable or partially written."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except (OSError, ValueError):
        logger.warning("ignoring the half-written %s", path)
        return None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
