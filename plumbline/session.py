"""SparkSession setup and runtime utilities shared by the jobs."""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources import files

logger = logging.getLogger(__name__)

_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs can also run on any caller-provided session."""
    builder = SparkSession.builder.appName("plumbline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(spark_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="plumbline-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/plumbline/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new path under the shared directory."""
    resolved_dir = output_dir or new_folder(spark, "output")
    logger.info("writing to %s", resolved_dir)
    return resolved_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size.

    In local mode, Spark's default of 200 is ignored unless it is set explicitly.
    """
    key = "spark.sql.shuffle.partitions"
    configured_partitions = (
        spark.conf.get(key, "1") if _is_local(spark) else spark.conf.get(key)
    )
    return max(int(configured_partitions), spark.sparkContext.defaultParallelism)


def get_size_limit(spark: SparkSession, name: str, default: int) -> int:
    """Return the per-process size limit from ``spark.plumbline.<name>``, or ``default``."""
    return int(spark.conf.get(f"spark.plumbline.{name}", str(default)))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was imported from a --py-files archive.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = f"{new_folder(spark, 'package')}.zip"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))
        _contexts_with_package.add(sc)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
