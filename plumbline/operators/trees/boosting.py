"""Gradient boosting with squared error loss, without row or feature subsampling.

A single pass aggregates one level's histograms for all fits, so a whole tuning grid needs no more
passes than its deepest fit. Rows are never shuffled between passes.

Each pass does little work per row, so sending rows to Python one at a time would cost more than
the aggregation itself. Rows are therefore packed once into blocks of arrays.

A root covers all rows, but its histograms can be derived from the previous tree's by subtracting
each leaf's value once per row. Only rows in the lighter leaves of the last level need aggregating.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.operators.model import BOOSTING, Model
from plumbline.operators.preparation import Preparation
from plumbline.operators.training_set import NO_FOLD, TrainingSet
from plumbline.operators.trees.binned_rows import (
    CachedBlockTable,
    RowBlock,
    bin_training_rows,
    packed,
    unpack_blocks,
)
from plumbline.operators.trees.binning import MAX_BINS, Binning, BitPackedBins
from plumbline.operators.trees.ensemble import TreeEnsemble, gather
from plumbline.operators.trees.growth import NODE_DTYPE, TreeBuilder, WeightedSample
from plumbline.operators.trees.in_place import MAX_CELLS, grow_in_place
from plumbline.operators.trees.routing import TreeRouter
from plumbline.operators.trees.splits import (
    Splits,
    add_to_joint_histograms,
    find_splits_from_histograms,
)

# Passes apply pending trees on the fly; the cached residuals are updated after this many trees.
_TREES_PER_UPDATE = 10
# Rewrite the stored blocks once they lag by half of the trees, or by this many, to truncate lineage.
_MAX_PENDING_TREES = 80
# Large sets of fits are split across copies of a block to cap its residuals at about 12 MB.
_ERRORS_PER_BLOCK = 1_400_000
_BLOCK_SCHEMA = "folds binary, bins binary, errors binary, fits binary"


class FitConfig(NamedTuple):
    """Configuration for one boosted model, trained on all training rows outside fold ``held_out``."""

    learning_rate: float
    max_depth: int
    held_out: int = NO_FOLD


@dataclass(frozen=True, eq=False)
class BoostingResult:
    """A fit's initial prediction and trees, with the gains and squared errors at each stage."""

    fit: FitConfig
    preparation: Preparation
    start: float
    trees: list[TreeEnsemble] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    errors: list[np.ndarray] = field(default_factory=list)

    def squared_errors(self, n_estimators: int) -> np.ndarray:
        """Return the training and held-out sums of squared errors after ``n_estimators`` trees."""
        return self.errors[n_estimators - 1]

    def model(self, n_estimators: int) -> Model:
        """Build a model from the first ``n_estimators`` trees."""
        return Model(
            BOOSTING,
            self.preparation,
            self.start,
            trees=TreeEnsemble.join(self.trees[:n_estimators]),
            gains=sum(self.gains[:n_estimators]),
            setting={
                "learning_rate": self.fit.learning_rate,
                "max_depth": self.fit.max_depth,
                "n_estimators": n_estimators,
            },
        )


class _ResidualBlock(NamedTuple):
    """A block of training rows: ``folds[row]``, ``bins[feature, row]`` and ``errors[fit, row]``.

    ``fits`` holds the indices of the fits whose residuals are stored in ``errors``.
    """

    folds: np.ndarray
    bins: np.ndarray
    errors: np.ndarray
    fits: np.ndarray = np.zeros(1, np.int32)

    @classmethod
    def unpack(
        cls, folds: bytes, bins: bytes, errors: bytes, fits: bytes
    ) -> _ResidualBlock:
        fold_ids = np.frombuffer(folds, np.int32)
        fit_ids = np.frombuffer(fits, np.int32)
        flat_arrays = np.frombuffer(bins, np.uint8), np.frombuffer(errors)
        return cls(
            fold_ids,
            *(values.reshape(-1, len(fold_ids)) for values in flat_arrays),
            fit_ids,
        )

    def errors_by_fit(self) -> dict[int, np.ndarray]:
        return dict(zip(self.fits.tolist(), self.errors))

    def __reduce__(self) -> tuple:
        """Pickle in a bit-packed form, since every pass copies the cached blocks to Python."""
        fits_in_int8 = (
            0 <= self.folds.min() and self.folds.max() <= np.iinfo(np.int8).max
        )
        folds = self.folds.astype(np.int8) if fits_in_int8 else self.folds
        return _decompress_block, (
            folds,
            BitPackedBins.of(self.bins),
            self.errors,
            self.fits,
        )


def _decompress_block(
    folds: np.ndarray, bins: BitPackedBins, *others: np.ndarray
) -> _ResidualBlock:
    return _ResidualBlock(folds, bins.bins(), *others)


# For each fit, the trees not yet applied to the blocks' residuals.
type _Pending = Sequence[Sequence[TreeRouter]]


class _RootHistogramState(NamedTuple):
    """State from each fit's latest tree, used to derive the next tree's root histograms.

    ``sums`` holds the root histograms assuming every last-level split sends all of its rows to
    the heavier leaf. ``corrections`` gives each row's actual residual minus the assumed one.
    """

    sums: np.ndarray
    corrections: list[TreeRouter]


def train_boosting(
    data: TrainingSet, learning_rate: float, max_depth: int, n_estimators: int
) -> Model:
    """Train one gradient-boosted model on all training rows."""
    fit = FitConfig(learning_rate, max_depth)
    return boost(data, [fit], n_estimators)[fit].model(n_estimators)


def boost(
    data: TrainingSet,
    fits: Sequence[FitConfig],
    n_estimators: int,
    max_bins: int = MAX_BINS,
) -> dict[FitConfig, BoostingResult]:
    """Train ``n_estimators`` trees for each fit, using its mean label as the initial prediction.

    Each fit's trees are independent of the other fits.
    """
    if n_estimators < 1 or any(
        f.max_depth < 1 or not 0 < f.learning_rate <= 1 for f in fits
    ):
        raise ValueError("boosting needs a tree, a level and a learning rate in (0, 1]")
    binning = Binning.fit(data, max_bins)
    with CachedBlockTable(
        bin_training_rows(data, binning), data.labels.n * len(fits)
    ) as table:
        starts = _compute_mean_labels(table, fits)
        table.replace(_stacked(table.stored, starts), _ResidualBlock.unpack)
        results = [
            BoostingResult(f, data.preparation, data.labels.mean + s)
            for f, s in zip(fits, starts)
        ]

        unwritten_trees = [[] for _ in fits]
        for stages in batched(range(1, n_estimators + 1), _TREES_PER_UPDATE):
            # Reset the root histogram state so rounding errors do not accumulate.
            pending, root_state = [[] for _ in fits], None
            for _ in stages:
                builder, root_state = _grow_next_trees(
                    table, binning, fits, pending, root_state
                )
                learning_rates = np.take(
                    [fit.learning_rate for fit in fits], builder.of_nodes("tree")
                )
                node_values, gains = learning_rates * builder.means(), builder.gains(
                    binning.n_features
                )
                trees = builder.each_tree(node_values)
                for result, fit_pending, tree, gain in zip(
                    results, pending, trees, gains
                ):
                    fit_pending.append(TreeRouter(tree))
                    result.trees.append(binning.restore(tree))
                    result.gains.append(gain)
            for result, sums in zip(
                results, _compute_squared_errors(table, fits, pending, len(stages))
            ):
                result.errors.extend(sums)
            if stages[-1] == n_estimators:
                break
            unwritten_trees = [
                previous + fit_pending
                for previous, fit_pending in zip(unwritten_trees, pending)
            ]
            if len(unwritten_trees[0]) < min(stages[-1] / 2, _MAX_PENDING_TREES):
                table.update(partial(_apply_pending_trees, pending))
            else:
                table.replace(
                    _rewritten(table.stored, unwritten_trees), _ResidualBlock.unpack
                )
                unwritten_trees = [[] for _ in fits]
    return dict(zip(fits, results))


def _compute_mean_labels(
    table: CachedBlockTable, fits: Sequence[FitConfig]
) -> list[float]:
    """Return the mean label of each fit's training rows, or 0 if it has none."""

    def accumulate(rows: RowBlock, sums: np.ndarray) -> None:
        for fit, fit_sums in zip(fits, sums):
            labels = rows.labels[rows.folds != fit.held_out]
            fit_sums += len(labels), labels.sum()

    counts, totals = table.summed((len(fits),), accumulate)
    return (totals / np.maximum(counts, 1)).tolist()


def _grow_next_trees(
    table: CachedBlockTable,
    binning: Binning,
    fits: Sequence[FitConfig],
    pending: _Pending,
    root_state: _RootHistogramState | None,
) -> tuple[TreeBuilder, _RootHistogramState | None]:
    """Grow each fit's next tree with one pass per level, returning root state if it fits in one pass."""
    learning_rates, max_depths, _ = map(np.array, zip(*fits))
    track_root_state = len(fits) * binning.ends.size <= MAX_CELLS
    next_root_histograms = (
        np.zeros((2, len(fits), *binning.ends.shape)) if track_root_state else None
    )

    def sample_block(
        block: _ResidualBlock, fit_id: int, router: TreeRouter
    ) -> tuple[np.ndarray, WeightedSample] | None:
        if (cached_residuals := block.errors_by_fit().get(fit_id)) is None:
            return None
        slots = router.values(block.bins)
        rows, bins = _select_training_rows(block, fits[fit_id], slots >= 0)
        residuals = _subtract_predictions(
            pending[fit_id], bins, gather(cached_residuals, rows)
        )
        return gather(slots, rows), WeightedSample(
            bins, np.broadcast_to(1.0, len(rows)), residuals
        )

    def is_splittable(nodes: np.ndarray) -> np.ndarray:
        return nodes["depth"] < max_depths[nodes["tree"]]

    def choose_splits(nodes: np.ndarray, histograms: np.ndarray) -> Splits:
        splits = find_splits_from_histograms(
            histograms, np.indices((binning.n_features, len(nodes)))[0]
        )
        if track_root_state:
            tree_ids = nodes["tree"]
            is_root = nodes["depth"] == 0
            next_root_histograms[:, tree_ids[is_root]] = histograms[:, is_root]
            leaf_values = learning_rates[tree_ids] * _get_heavier_child_means(
                nodes, splits
            )
            for i in np.flatnonzero(
                (splits.gain <= 0) | (nodes["depth"] + 1 == max_depths[tree_ids])
            ):
                next_root_histograms[1, tree_ids[i]] -= (
                    leaf_values[i] * histograms[0, i]
                )
        return splits

    roots = np.zeros(len(fits), NODE_DTYPE)
    root_histograms = root_state and _compute_corrected_histograms(
        table, binning, fits, root_state
    )
    builder = grow_in_place(
        table,
        binning,
        roots,
        sample_block,
        is_splittable,
        choose_splits,
        of_roots=root_histograms,
    )
    return builder, (
        _RootHistogramState(
            next_root_histograms,
            _build_correction_trees(builder, learning_rates, max_depths),
        )
        if track_root_state
        else None
    )


def _get_heavier_child_means(nodes: np.ndarray, splits: Splits) -> np.ndarray:
    """Return the mean of each node's heavier child (right on ties), or its own mean if it is a leaf."""
    parent = np.array([nodes["weight"], nodes["total"]])
    left = np.array([splits.left_weight, splits.left_total]) * (splits.gain > 0)
    weight, total = np.where(2 * left[0] > parent[0], left, parent - left)
    return total / np.maximum(weight, 1)


def _build_correction_trees(
    builder: TreeBuilder, learning_rates: np.ndarray, max_depths: np.ndarray
) -> list[TreeRouter]:
    """Build trees that predict 0 except in the lighter last-level leaves. See `_RootHistogramState`."""
    tree_ids = builder.of_nodes("tree")
    weights = builder.of_nodes("weight")
    trees = builder.trees(learning_rates[tree_ids] * builder.means())
    left, right = trees.children[
        builder.of_nodes("depth") + 1 == max_depths[tree_ids]
    ].T
    lighter, heavier = np.where(
        weights[left] > weights[right], [right, left], [left, right]
    )
    corrections = np.zeros(len(trees))
    corrections[lighter] = trees.value[heavier] - trees.value[lighter]
    return list(map(TreeRouter, builder.each_tree(corrections)))


def _compute_corrected_histograms(
    table: CachedBlockTable,
    binning: Binning,
    fits: Sequence[FitConfig],
    root_state: _RootHistogramState,
) -> np.ndarray:
    """Compute the next root histograms in one pass, aggregating only rows that need a correction."""
    sizes = binning.sizes
    routers = root_state.corrections

    def accumulate(block: _ResidualBlock, histograms: np.ndarray) -> None:
        for fit_id in block.fits:
            corrections = routers[fit_id].values(block.bins)
            rows, bins = _select_training_rows(block, fits[fit_id], corrections != 0)
            root_slots = np.zeros(len(rows), np.uint8)
            weights = np.broadcast_to(0.0, len(rows))
            add_to_joint_histograms(
                histograms[fit_id, None],
                sizes,
                root_slots,
                bins,
                weights,
                gather(corrections, rows),
            )

    return root_state.sums + table.summed(root_state.sums.shape[1:], accumulate)


def _select_training_rows(
    block: _ResidualBlock, fit: FitConfig, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and bins of the rows in ``mask``, excluding the fit's held-out fold."""
    rows = np.flatnonzero(mask & (block.folds != fit.held_out))
    return rows, block.bins if len(rows) == len(mask) else gather(block.bins, rows)


def _subtract_predictions(
    trees: Sequence[TreeRouter], bins: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Subtract the trees' predictions from ``errors`` in place."""
    for tree in trees:
        errors -= tree.values(bins)
    return errors


def _compute_squared_errors(
    table: CachedBlockTable, fits: Sequence[FitConfig], pending: _Pending, n_stages: int
) -> np.ndarray:
    """Sum squared errors by fit, pending tree and subset (training rows, then held-out rows)."""

    def accumulate(block: _ResidualBlock, sums: np.ndarray) -> None:
        for fit_id, cached_residuals in block.errors_by_fit().items():
            residuals = cached_residuals.copy()
            held_out = np.flatnonzero(block.folds == fits[fit_id].held_out)
            for tree, stage_sums in zip(pending[fit_id], sums[fit_id]):
                squared_errors = np.square(
                    _subtract_predictions([tree], block.bins, residuals)
                )
                stage_sums[1] += gather(squared_errors, held_out).sum()
                squared_errors[held_out] = 0
                stage_sums[0] += squared_errors.sum()

    return table.summed((len(fits), n_stages), accumulate).transpose(1, 2, 0)


def _stacked(rows: DataFrame, starts: Sequence[float]) -> DataFrame:
    """Build blocks of binned rows with the residuals of each fit's initial prediction."""

    def build_residual_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, folds, labels, bins in unpack_blocks(batches):
            for fit_ids in batched(
                range(len(starts)), max(1, _ERRORS_PER_BLOCK // len(labels))
            ):
                residuals = labels - np.take(starts, fit_ids)[:, None]
                yield packed(
                    _ResidualBlock(folds, bins, residuals, np.array(fit_ids, np.int32))
                )

    return rows.mapInArrow(build_residual_blocks, _BLOCK_SCHEMA)


def _apply_pending_trees(pending: _Pending, block: _ResidualBlock) -> _ResidualBlock:
    residuals = block.errors.copy()
    for fit_id, fit_residuals in zip(block.fits, residuals):
        _subtract_predictions(pending[fit_id], block.bins, fit_residuals)
    return block._replace(errors=residuals)


def _rewritten(blocks: DataFrame, pending: _Pending) -> DataFrame:
    def update_residuals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            packed(_apply_pending_trees(pending, block))
            for block in unpack_blocks(batches, _ResidualBlock.unpack)
        )

    return blocks.mapInArrow(update_residuals, _BLOCK_SCHEMA)
