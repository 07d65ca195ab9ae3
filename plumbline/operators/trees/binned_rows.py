"""The binned table used for tree training, and the aggregation run on each pass over it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from plumbline.functions.columns import column
from plumbline.functions.hashing import key_hash
from plumbline.operators.training_set import TrainingSet
from plumbline.operators.trees.binning import Binning
from plumbline.operators.trees.ensemble import build_feature_matrix
from plumbline.session import new_folder, ship_package, get_shuffle_partitions
from plumbline.sources import files

# The key hash, the fold, the mean-centred label and one byte per feature.
BINNED_SCHEMA = "key long, fold int, label double, bins binary"
# The same rows as blocks serialized by `packed`.
_BLOCK_SCHEMA = "keys binary, folds binary, labels binary, bins binary"

# Collect partial sums of up to 32 MB directly; at that size a shuffle would only add overhead.
MAX_UNMERGED_CELLS = 2_000_000

# Approximate number of rows processed at a time, to amortize NumPy's per-call overhead.
BLOCK_ROWS = 200_000

# With fewer (row, tree) pairs than this, a task takes longer to start than to run.
_LEAST_WORK_PER_TASK = 32_768
# A block can be several megabytes, so writers and readers must not buffer thousands of them.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_BLOCK_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# Read one file per task, matching how they were written, so partitions stay balanced.
_FILE_PER_TASK_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
}


class RowBlock(NamedTuple):
    """A columnar block of `BINNED_SCHEMA` rows, with bins indexed as ``bins[feature, row]``."""

    keys: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> RowBlock:
        keys, folds, labels = (
            batch[name].to_numpy() for name in ("key", "fold", "label")
        )
        return cls(keys.view(np.uint64), folds, labels, _decode_bin_matrix(batch))

    @classmethod
    def unpack(cls, keys: bytes, folds: bytes, labels: bytes, bins: bytes) -> RowBlock:
        arrays = (
            np.frombuffer(keys, np.uint64),
            np.frombuffer(folds, np.int32),
            np.frombuffer(labels),
        )
        return cls(*arrays, np.frombuffer(bins, np.uint8).reshape(-1, len(arrays[0])))

    @classmethod
    def join(cls, blocks: list[RowBlock]) -> RowBlock:
        return cls(*(np.concatenate(values, axis=-1) for values in zip(*blocks)))

    def split(self, n_blocks: int) -> Iterator[RowBlock]:
        """Split into ``n_blocks`` evenly sized blocks, or fewer if there are not enough rows."""
        n_blocks = min(n_blocks, len(self.keys))
        return map(
            RowBlock, *(np.array_split(values, n_blocks, axis=-1) for values in self)
        )

    def batch(self) -> pa.RecordBatch:
        columns = [
            self.keys.view(np.int64),
            self.folds,
            self.labels,
            _encode_bin_column(self.bins),
        ]
        return pa.record_batch(columns, ["key", "fold", "label", "bins"])


def _encode_bin_column(bins: np.ndarray) -> pa.Array:
    """Encode ``bins[feature, row]`` as one binary value per row."""
    buffers = [None, pa.py_buffer(bins.T.tobytes())]
    return pa.Array.from_buffers(pa.binary(len(bins)), bins.shape[1], buffers).cast(
        pa.binary()
    )


def _decode_bin_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Decode the ``bins`` column of a non-empty batch into ``bins[feature, row]``."""
    width = len(batch["bins"][0].as_py())
    fixed = batch["bins"].cast(pa.binary(width))
    flat = np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    )
    return np.ascontiguousarray(flat.reshape(-1, width).T)


def bin_training_rows(data: TrainingSet, binning: Binning) -> DataFrame:
    """Bin the training rows and return a DataFrame with `BINNED_SCHEMA`."""
    ship_package(data.rows.sparkSession)

    @arrow_udf("binary")
    def bin_features(*fields: pa.Array) -> pa.Array:
        return _encode_bin_column(
            binning.bins(build_feature_matrix(fields, binning.n_features))
        )

    return data.preparation.apply(data.rows).select(
        (key_hash(data.key, data.seed) if data.key else lit(0).cast("long")).alias(
            "key"
        ),
        (col("fold") if data.key else lit(0)).alias("fold"),
        (column(data.label).cast("double") - data.labels.mean).alias("label"),
        bin_features(*data.preparation.fields).alias("bins"),
    )


def coalesce_blocks(blocks: Iterable[RowBlock], size: int) -> Iterator[RowBlock]:
    """Concatenate blocks until each has at least ``size`` rows. The last may be smaller."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block.keys)
        if n_rows >= size:
            yield RowBlock.join(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield RowBlock.join(buffer)


def packed(block: NamedTuple) -> pa.RecordBatch:
    """Serialize a block as a single-row batch with one binary column per array."""
    return pa.record_batch(
        [pa.array([values.tobytes()]) for values in block], block._fields
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], unpack: Callable = RowBlock.unpack
) -> Iterator:
    """Deserialize the blocks written by `packed`, one per row of ``batches``."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield unpack(*(value.as_buffer() for value in row))


def _repartition_as_blocks(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Pack `BINNED_SCHEMA` rows into blocks and distribute them evenly across partitions.

    Rows are packed before the shuffle, which then moves a few large values instead of every row.
    Sorting by content makes partition assignment deterministic on task retry, whatever the input
    order.
    """

    def assign_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_blocks(map(RowBlock.of, batches), BLOCK_ROWS):
            for partition_id, chunk in enumerate(block.split(n_partitions)):
                yield packed(chunk).append_column(
                    "task", pa.array([partition_id], pa.int32())
                )

    def merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(packed, coalesce_blocks(unpack_blocks(batches), BLOCK_ROWS))

    return (
        rows.sortWithinPartitions(xxhash64(*rows.columns))
        .mapInArrow(assign_partitions, f"{_BLOCK_SCHEMA}, task int")
        .withColumn("turn", monotonically_increasing_id())
        .repartitionById(n_partitions, "task")
        .sortWithinPartitions("turn")
        .select(*RowBlock._fields)
        .mapInArrow(merge_blocks, _BLOCK_SCHEMA)
    )


def _retain_freed_memory() -> None:
    """Make the allocator retain freed memory, avoiding page faults on every block of a pass.

    The C allocator retains up to twice the size of the largest freed allocation under 32 MB.
    """
    np.empty(31 << 20, np.uint8)


class _SparsePartial(NamedTuple):
    """Partial sums for ``size`` cells, stored as the non-zero ``values`` and a position bitmap."""

    size: int
    filled: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> _SparsePartial:
        is_nonzero = cells != 0
        return cls(len(cells), np.packbits(is_nonzero), cells.compress(is_nonzero))

    @staticmethod
    def total(partials: list[_SparsePartial]) -> np.ndarray:
        cells = np.zeros(partials[0].size, np.complex128)
        for _, bitmap, values in partials:
            cells[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
        return cells


class CachedBlockTable:
    """`BINNED_SCHEMA` ``rows`` cached as blocks, backed by Parquet to survive executor loss.

    ``workload`` is the number of (row, tree) pairs per pass. Every task returns a full set of sums,
    so there is at most one task per core. The blocks are stored in an RDD because training takes
    up to a thousand passes, and query planning would cost more than a small pass itself.
    """

    def __init__(self, rows: DataFrame, workload: int) -> None:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.tasks = min(cores, math.ceil(workload / _LEAST_WORK_PER_TASK))
        self._session = rows.sparkSession.newSession()
        self._folder = None
        for setting, value in (_BLOCK_READ_CONF | _FILE_PER_TASK_CONF).items():
            self._session.conf.set(setting, value)
        self.replace(_repartition_as_blocks(rows, self.tasks), RowBlock.unpack)

    def replace(self, blocks_df: DataFrame, unpack: Callable[..., Any]) -> None:
        """Overwrite the table with the serialized ``blocks_df``, which may derive from `stored`."""
        folder = new_folder(blocks_df.sparkSession, "trees")
        blocks_df.write.options(**_BLOCK_WRITE_OPTIONS).parquet(folder)
        self.close()
        self._folder = folder
        self.stored = (
            self._session.read.schema(blocks_df.schema)
            .parquet(folder)
            .coalesce(self.tasks)
        )
        self._blocks = self.stored.rdd.map(lambda row: unpack(*row))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Transform each block and cache the result. Lost blocks are recomputed from `stored`."""
        updated_rdd = self._blocks.map(transform).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._blocks, previous_rdd = updated_rdd, self._blocks
        try:
            updated_rdd.count()
        finally:
            previous_rdd.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the serialized blocks in a session that deletes shuffle files after each query."""
        session = spark.newSession()
        partition_conf = {"spark.sql.shuffle.partitions": get_shuffle_partitions(spark)}
        for setting, value in (
            _BLOCK_READ_CONF | _SHUFFLE_CLEANUP_CONF | partition_conf
        ).items():
            session.conf.set(setting, value)
        return session.read.schema(self.stored.schema).parquet(self._folder)

    def summed(
        self, shape: tuple[int, ...], add_block: Callable[[Any, np.ndarray], None]
    ) -> np.ndarray:
        """Aggregate all rows into two arrays of sums, each of the given ``shape``.

        ``add_block`` accumulates a block into ``sums[..., 0]`` and ``sums[..., 1]`` in place.
        """
        n_reducers = (
            self.tasks if self.tasks * math.prod(shape) > MAX_UNMERGED_CELLS else 0
        )

        def sum_partition(blocks: Iterable) -> Iterator[_SparsePartial]:
            _retain_freed_memory()
            sums = np.zeros((*shape, 2))
            for block in blocks:
                add_block(block, sums)
            return map(
                _SparsePartial.of,
                np.array_split(sums.ravel().view(np.complex128), n_reducers or 1),
            )

        def key_by_reducer(partition_id: int, blocks: Iterable) -> Iterator[tuple]:
            return (
                (reducer_id, (partition_id, partial))
                for reducer_id, partial in enumerate(sum_partition(blocks))
            )

        def merge_partials(partials: Iterable[tuple]) -> list[_SparsePartial]:
            ordered = [partial for _, partial in sorted(partials, key=itemgetter(0))]
            return [_SparsePartial.of(_SparsePartial.total(ordered))] if ordered else []

        if n_reducers:
            partials_rdd = self._blocks.mapPartitionsWithIndex(
                key_by_reducer
            ).partitionBy(n_reducers, int)
            merged_rdd = partials_rdd.values().mapPartitions(merge_partials)
            cells = np.concatenate(
                [_SparsePartial.total([chunk]) for chunk in merged_rdd.collect()]
            )
            merged_rdd.cleanShuffleDependencies()
        else:
            cells = _SparsePartial.total(
                self._blocks.mapPartitions(sum_partition).collect()
            )
        return np.array([cells.real, cells.imag]).reshape(2, *shape)

    def close(self) -> None:
        if self._folder:
            self._blocks.unpersist()
            files.remove_owned_dir(self._session, self._folder)
            self._folder = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()
