"""Versioned Parquet tables that remain readable during writes and after interrupted writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.operators.merge import latest_per_key
from plumbline.sources import files

BATCHES_PER_SNAPSHOT = 32

_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A directory of numbered versions, each visible only after its commit marker is written.

    If ``keep_versions`` is set, each commit retains only that many of the versions written by this
    instance. Versions from earlier runs are never deleted, as other readers may depend on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keep_versions: int | None = None,
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least the newest version must be kept")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keep_versions = keep_versions
        self._written: dict[int, str] = {}

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        paths = {
            name: f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
        }
        return {
            int(name.partition("-")[0]): path
            for name, path in paths.items()
            if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
        }

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read ``paths``, or by default the latest version (empty before the first commit)."""
        paths = list(self.versions().values())[-1:] if paths is None else paths
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the next or the given version, unless it is already committed."""
        committed = self.versions()
        version = max(committed, default=-1) + 1 if version is None else version
        if version not in committed:
            version_path = f"{self.path}/{version:012d}-{uuid.uuid4().hex}"
            df.write.parquet(version_path)
            files.write_text(self.spark, f"{version_path}/{_COMMIT_MARKER}", "")
            self._written[version] = version_path
        if self.keep_versions:
            self.retire_before(version + 1 - self.keep_versions)

    def retire_before(self, version: int) -> None:
        """Delete versions older than ``version``, but only those written by this instance."""
        for expired_version in [v for v in self._written if v < version]:
            files.remove_owned_dir(self.spark, self._written.pop(expired_version))


class UpsertTable:
    """A merge-on-read table holding the latest row per key, according to the ``order`` columns.

    Batches are stored alongside the latest snapshot, so write cost scales with batch size rather
    than table size. They are periodically compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        order: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._batches = VersionedTable(spark, f"{path}/batches", schema)
        self._key = key
        self._order = order
        self._period = batches_per_snapshot

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Replaying a batch is idempotent."""
        self._batches.commit(df, batch_id)
        if (batch_id + 1) % self._period == 0:
            self._snapshots.commit(self.read(), batch_id)
            # Retain the previous snapshot and the batches after it for in-flight readers.
            self._snapshots.retire_before(batch_id - self._period)
            self._batches.retire_before(batch_id - self._period + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key as of the last committed batch."""
        snapshots = self._snapshots.versions()
        snapshot_version = max(snapshots, default=-1)
        batch_paths = [
            path for v, path in self._batches.versions().items() if v > snapshot_version
        ]
        paths = list(snapshots.values())[-1:] + batch_paths
        df = self._snapshots.read(paths)
        return latest_per_key(df, self._key, self._order) if len(paths) > 1 else df
