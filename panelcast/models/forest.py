"""Array-backed regression trees and vectorized tree traversal."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Sentinel threshold for an unsplit node; never used by a real split.
LAST_BIN = 255
# Trees are traversed in batches of up to this many leaves in total.
_ROUTED_LEAVES = 512


class Forest(NamedTuple):
    """Perfect binary trees of equal depth, one per array row, with nodes in level order.

    A row goes right if its value in the node's column exceeds the node's threshold (``cuts``); an unsplit
    node sends all rows left. Features come from :func:`with_missing_low_and_high`, so a column index encodes
    both a feature and the direction of its missing values. ``gains`` holds each split's reduction in
    squared error, and ``values`` holds each leaf's contribution to the prediction.
    """

    columns: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, n_trees: int, arrays: Iterable[Sequence]) -> Forest:
        """Rebuild a forest from the output of :meth:`to_lists`."""
        return cls(*(np.array(array).reshape(n_trees, -1) for array in arrays))

    @classmethod
    def without_splits(cls, n_trees: int, depth: int) -> Forest:
        shape = n_trees, 2**depth - 1
        return cls(
            np.zeros(shape, int),
            np.full(shape, LAST_BIN),
            np.zeros(shape),
            np.zeros((n_trees, 2**depth)),
        )

    def to_lists(self) -> list[list]:
        return [array.ravel().tolist() for array in self]

    @property
    def depth(self) -> int:
        return self.columns.shape[1].bit_length()

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time.

        Splits repeat across trees, so each distinct split is evaluated once. With bitmasks, one operation routes 64 rows.
        """
        n_rows = features.shape[1]
        splits, split_ids = np.unique(
            _to_complex_pairs(self.columns, self.cuts), return_inverse=True
        )
        masks = np.zeros((len(splits), -(-n_rows // 64)), np.uint64)
        for bits, split in zip(masks.view(np.uint8), splits.tolist(), strict=True):
            bits[: -(-n_rows // 8)] = np.packbits(
                features[int(split.real)] > split.imag
            )
        split_ids, batch_size = split_ids.reshape(self.columns.shape), max(
            _ROUTED_LEAVES >> self.depth, 1
        )
        for i in range(0, len(split_ids), batch_size):
            yield from (
                leaf.astype(np.intp)
                for leaf in route_rows(masks[split_ids[i : i + batch_size]], n_rows)
            )

    def steps(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to every row's prediction."""
        return map(np.take, self.values, self.leaves(features))


def route_rows(split_masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Return every row's leaf index per tree. ``split_masks`` has a bitmask of rows going right per tree and node."""
    n_trees, n_nodes, n_words = split_masks.shape
    positions = np.zeros((n_trees, n_rows), np.min_scalar_type(n_nodes))
    node_masks = ~np.zeros((n_trees, 1, n_words), np.uint64)
    for level in range(n_nodes.bit_length()):
        right = node_masks & split_masks[:, 2**level - 1 : 2 ** (level + 1) - 1]
        positions += positions
        positions += np.unpackbits(
            np.bitwise_or.reduce(right, axis=1).view(np.uint8), axis=1, count=n_rows
        )
        if level + 1 < n_nodes.bit_length():
            node_masks = np.stack([node_masks ^ right, right], axis=2).reshape(
                n_trees, 2 ** (level + 1), n_words
            )
    return positions


def _to_complex_pairs(real: np.ndarray, imag: np.ndarray) -> np.ndarray:
    """Encode pairs as complex numbers, which sort faster than the rows of a 2D array."""
    return np.stack([real, imag], axis=-1, dtype=float).view(complex).ravel()


def with_missing_low_and_high(features: np.ndarray) -> np.ndarray:
    """Stack two copies of an (n_features, n_rows) array: the first with NaN as -inf, the second with NaN as +inf."""
    return np.concatenate([np.fmax(features, -np.inf), np.fmin(features, np.inf)])
