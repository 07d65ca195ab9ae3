"""Grow trees from histograms aggregated per partition, without shuffling rows.

Uses histogram subtraction: aggregate the lighter sibling and derive the other from their parent.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np

from plumbline.operators.trees.binned_rows import CachedBlockTable
from plumbline.operators.trees.binning import Binning
from plumbline.operators.trees.growth import TreeBuilder, WeightedSample
from plumbline.operators.trees.routing import TreeRouter
from plumbline.operators.trees.splits import Splits, add_to_joint_histograms

# Maximum histogram cells per pass (32 MB). Larger levels take multiple passes.
MAX_CELLS = 2_000_000

# Takes a block, a tree ID and a router that maps rows to node slots (-1 for unselected nodes).
# Returns the selected rows' slots and sample, or None if the block does not apply to that tree.
type Sampler = Callable[
    [Any, int, TreeRouter], tuple[np.ndarray, WeightedSample] | None
]


def grow_in_place(
    table: CachedBlockTable,
    binning: Binning,
    roots: np.ndarray,
    sample_block: Sampler,
    is_splittable: Callable[[np.ndarray], np.ndarray],
    choose_splits: Callable[[np.ndarray, np.ndarray], Splits],
    max_cells: int = MAX_CELLS,
    of_roots: np.ndarray | None = None,
) -> TreeBuilder:
    """Grow trees by applying ``choose_splits`` to all splittable nodes and their histograms.

    Nodes are processed in LIFO order, so about one pass's parent histograms are retained per level.
    Supply precomputed root histograms as ``of_roots`` to skip the pass that computes them.
    """
    builder = TreeBuilder(roots)
    stack = []
    nodes_per_pass = max(1, max_cells // binning.ends.size)

    def split_nodes(nodes: np.ndarray, histograms: np.ndarray) -> None:
        splits = choose_splits(nodes, histograms)
        left, right = builder.split(nodes, splits).reshape(2, -1)
        siblings = np.where(
            left["weight"] <= right["weight"], [left, right], [right, left]
        )
        splittable_pairs = np.flatnonzero(is_splittable(siblings[1]))
        splittable_pairs = splittable_pairs[
            left["tree"][splittable_pairs].argsort(stable=True)
        ]
        parents = np.flatnonzero(splits.gain > 0)
        stack.extend(
            (siblings[:, i], histograms[:, parents[i]].copy()) for i in splittable_pairs
        )

    def split_next_batch() -> None:
        siblings, parent_histograms = (
            np.stack(parts, axis=1) for parts in zip(*stack[-nodes_per_pass:])
        )
        del stack[-nodes_per_pass:]
        lighter, heavier = siblings
        lighter_histograms = _histograms(table, binning, builder, lighter, sample_block)
        splittable_mask = is_splittable(lighter)
        parent_histograms -= lighter_histograms
        histograms = np.concatenate(
            [lighter_histograms[:, splittable_mask], parent_histograms], axis=1
        )
        split_nodes(np.concatenate([lighter[splittable_mask], heavier]), histograms)

    splittable_roots = np.flatnonzero(is_splittable(builder.roots))
    for start in range(0, len(splittable_roots), nodes_per_pass):
        batch = splittable_roots[start : start + nodes_per_pass]
        if of_roots is None:
            histograms = _histograms(
                table, binning, builder, builder.roots[batch], sample_block
            )
        else:
            histograms = of_roots[:, batch]
        builder.roots["weight"][batch], builder.roots["total"][batch] = histograms[
            :, :, 0
        ].sum(axis=2)
        split_nodes(builder.roots[batch], histograms)
        while stack:
            split_next_batch()
    return builder


def _histograms(
    table: CachedBlockTable,
    binning: Binning,
    builder: TreeBuilder,
    nodes: np.ndarray,
    sample_block: Sampler,
) -> np.ndarray:
    """Aggregate histograms for the given leaves in one pass. ``nodes`` must be sorted by tree."""
    tree_ids, offsets, counts = np.unique(
        nodes["tree"], return_index=True, return_counts=True
    )
    slot_by_node = np.full(builder.size, -1, np.int32)
    slot_by_node[nodes["number"]] = np.arange(len(nodes)) - offsets.repeat(counts)
    routers = list(map(TreeRouter, builder.each_tree(slot_by_node, tree_ids)))
    sizes = binning.sizes

    def accumulate(block: Any, histograms: np.ndarray) -> None:
        for tree_id, router, tree_histograms in zip(
            tree_ids.tolist(), routers, np.split(histograms, offsets[1:])
        ):
            if sampled := sample_block(block, tree_id, router):
                slots, rows = sampled
                add_to_joint_histograms(tree_histograms, sizes, slots, *rows)

    return table.summed((len(nodes), *binning.ends.shape), accumulate)
