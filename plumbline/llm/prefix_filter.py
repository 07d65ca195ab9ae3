"""Per-task step of the Jaccard join: prefix-filter a tile's pairs, then verify the candidates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from plumbline.llm.ngram_counts import scramble_keys


def min_overlap(size, threshold: Fraction):
    """Return the minimum shingle overlap a set of this size needs to reach ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


class Tile:
    """Shingle sets to compare within one block or across two. Row sets are integer bitmaps."""

    def __init__(self, rows: pa.Table, threshold: Fraction, n_orderings: int) -> None:
        metadata = rows.select(["node", "block", "size"]).to_pydict()
        self.nodes, self.blocks, self.sizes = metadata.values()
        self.shared = [
            shingles.values.to_numpy().view(np.uint64) for shingles in rows["shared"]
        ]
        self.across_blocks = rows["low"][0] != rows["high"][0]
        self.similarity = threshold
        self.orders = n_orderings

    def similar_pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield (smaller node, larger node, similarity) for each pair that meets the threshold."""
        for row, candidates in enumerate(self._candidates()):
            while candidates:
                other_row = candidates.bit_length() - 1
                candidates ^= 1 << other_row
                if jaccard := self._verified(row, other_row):
                    yield *sorted((self.nodes[row], self.nodes[other_row])), jaccard

    def connections(self) -> Iterator[tuple[int, int]]:
        """Pair each non-root node with the smallest node in its connected component.

        Uses union-find and skips verification of pairs that are already connected.
        """
        component_rows, parent = defaultdict(int), {}

        def find_root(node: int) -> int:
            while node in parent:
                node = parent[node]
            return node

        for row, candidates in enumerate(self._candidates()):
            root = find_root(self.nodes[row])
            component_rows[root] |= 1 << row
            while candidates := candidates & ~component_rows[root]:
                other_row = candidates.bit_length() - 1
                candidates ^= 1 << other_row
                if self._verified(row, other_row):
                    root, larger_root = sorted((root, find_root(self.nodes[other_row])))
                    parent[larger_root] = root
                    component_rows[root] |= component_rows.pop(larger_root)
        return ((node, find_root(node)) for node in parent)

    def _candidates(self) -> Iterator[int]:
        """Yield each row's bitmap of earlier rows that pass the prefix filter in every ordering."""
        inverted_indexes = [defaultdict(int) for _ in range(self.orders)]
        block_rows = defaultdict(int)
        for row, (block, shingles) in enumerate(
            zip(self.blocks, self.shared, strict=True)
        ):
            row_bit = 1 << row
            candidates = ~block_rows[block] if self.across_blocks else ~0
            block_rows[block] |= row_bit
            prefix_length = (
                len(shingles) - min_overlap(self.sizes[row], self.similarity) + 1
            )
            for ordering, index in enumerate(inverted_indexes):
                overlapping_rows = 0
                for shingle in _reorder_shingles(shingles, ordering)[
                    :prefix_length
                ].tolist():
                    overlapping_rows |= index[shingle]
                    index[shingle] |= row_bit
                candidates &= overlapping_rows
            yield candidates

    def _verified(self, row: int, other_row: int) -> float | None:
        overlap = len(
            np.intersect1d(self.shared[row], self.shared[other_row], assume_unique=True)
        )
        union = self.sizes[row] + self.sizes[other_row] - overlap
        return (
            overlap / union if overlap >= min_overlap(union, self.similarity) else None
        )


def _reorder_shingles(shingles: np.ndarray, ordering: int) -> np.ndarray:
    """Rehash and sort shingles, seeded by ``ordering``; 0 keeps the stored frequency order."""
    if ordering == 0:
        return shingles
    return np.sort(
        scramble_keys(
            shingles ^ np.uint64(xxhash.xxh3_64_intdigest(b"", seed=ordering))
        )
    )
