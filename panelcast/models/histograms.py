"""Executor-side gradient boosting: hold blocks of binned rows and sum their residuals by node, feature and bin."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_, xor
from typing import NamedTuple

import numpy as np

from panelcast.models.forest import LAST_BIN, Forest

# Bundling features is only worthwhile when each code covers many rows.
_ROWS_PER_CODE = 48
# All codes are read at every tree level, so a bundle's codes must fit in one byte.
_MAX_CODES = 2**8
# A table lookup over all codes costs as much as this many vectorized comparisons.
_MAX_COMPARISONS = 8
# When more than this fraction of a block's rows is selected, zero-weighting the rest is cheaper than filtering.
_DENSE_SHARE = 0.7


class Block(NamedTuple):
    """A block of training rows for one ``fit``. ``drawn`` marks the rows sampled for the next tree.

    Features with few distinct bin combinations are bundled, with one code per combination, so a single pass over
    the codes covers all of them. ``codes`` has one row per bundle. For each feature, ``bundles`` holds its bundle
    index and ``bins`` maps each code to a bin. The last of the ``n_bins`` bins holds missing values.
    """

    fit: int
    lot: int
    n_bins: int
    codes: np.ndarray
    bundles: list[int]
    bins: list[np.ndarray]
    residuals: np.ndarray
    drawn: np.ndarray

    @classmethod
    def of(
        cls,
        fit: int,
        block_seed: int,
        n_bins: int,
        binned_features: np.ndarray,
        labels: np.ndarray,
    ) -> Block:
        """Build a block by bundling an (n_features, n_rows) array of bins. ``block_seed`` seeds its row sampling."""
        max_codes = min(len(labels) // _ROWS_PER_CODE, _MAX_CODES)
        code_dtype = np.min_scalar_type(n_bins - 1)
        codes, bundles, bins = [], [], []
        for column in binned_features:
            if codes:
                pairs = codes[-1].astype(np.intp) * n_bins + column
                observed = np.bincount(pairs) > 0
            if codes and observed.sum() <= max_codes:
                previous_codes, feature_bins = np.divmod(
                    np.flatnonzero(observed), n_bins
                )
                bundle_start = bundles.index(bundles[-1])
                bins[bundle_start:] = [
                    code_to_bin[previous_codes] for code_to_bin in bins[bundle_start:]
                ]
                codes[-1] = (np.cumsum(observed) - 1).astype(code_dtype)[pairs]
            else:
                feature_bins = np.arange(n_bins)
                codes.append(column.astype(code_dtype))
            bundles.append(len(codes) - 1)
            bins.append(feature_bins.astype(np.int16))
        return cls(
            fit,
            block_seed,
            n_bins,
            np.array(codes),
            bundles,
            bins,
            labels,
            np.ones(len(labels), bool),
        )

    def redrawn(self, fraction: float, *seeds: int) -> Block:
        """Return the block with a new random sample of its rows."""
        rng = np.random.default_rng([seed % 2**64 for seed in (*seeds, self.lot)])
        return self._replace(drawn=rng.random(len(self.residuals)) < fraction)

    def after(self, tree: Forest) -> Block:
        """Return the block with a fitted tree's predictions subtracted from all residuals, sampled or not."""
        predictions = tree.values[0][self._places(tree, tree.depth)]
        return self._replace(
            residuals=np.subtract(self.residuals, predictions, out=predictions)
        )

    def histograms(self, tree: Forest, level: int, nodes: Sequence[int]) -> np.ndarray:
        """Count sampled rows and sum their residuals by node, feature and bin. ``nodes`` are positions in ``level``."""
        rows_by_node = self._rows_by_node(tree, level, nodes)
        sizes = {
            bundle: len(bins)
            for bundle, bins in zip(self.bundles, self.bins, strict=True)
        }
        width = max(sizes.values())
        codes = np.concatenate(
            [bundle * width + np.arange(sizes[bundle]) for bundle in self.bundles]
        )
        slots = np.concatenate(
            [
                index * self.n_bins + bins.astype(np.intp)
                for index, bins in enumerate(self.bins)
            ]
        )
        histograms = np.zeros((len(nodes), len(self.bins), self.n_bins), complex)
        for histogram, node in zip(histograms, nodes, strict=True):
            np.add.at(
                histogram.ravel(),
                slots,
                self._sums_by_code(rows_by_node[node], sizes).take(codes),
            )
        return np.stack([histograms.imag, histograms.real], axis=1)

    def _sums_by_code(self, rows: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
        """Sum the rows' residuals by bundle and code. Given enough rows, two bundles are aggregated in one pass."""
        # The imaginary part counts rows, so a single pass yields both the sum and the count.
        weights = self.residuals.take(rows) + 1j
        if len(rows) > _DENSE_SHARE * len(self.residuals):
            codes = self.codes
            selected_weights = weights
            weights = np.zeros(len(self.residuals), complex)
            weights[rows] = selected_weights
        else:
            # All indices are in bounds; "wrap" is used only because it is the fastest mode.
            codes = self.codes.take(rows, axis=1, mode="wrap")
        sums = np.zeros((len(sizes), max(sizes.values())), complex)
        pending = sorted(sizes, key=sizes.get)
        while pending:
            large = pending.pop()
            if not pending or sizes[large] * sizes[pending[0]] > min(
                len(rows), _MAX_CODES**2
            ):
                np.add.at(sums[large], codes[large].astype(np.intp), weights)
                continue
            small = pending.pop(0)
            pairs = (
                np.multiply(codes[large], sizes[small], dtype=np.uint16) + codes[small]
            )
            joint = np.zeros((sizes[large], sizes[small]), complex)
            np.add.at(joint.ravel(), pairs.astype(np.intp), weights)
            sums[large, : sizes[large]], sums[small, : sizes[small]] = joint.sum(
                axis=1
            ), joint.sum(axis=0)
        return sums

    def _rows_by_node(
        self, tree: Forest, level: int, nodes: Sequence[int]
    ) -> dict[int, np.ndarray]:
        """Return the indices of the sampled rows that reach each node. ``nodes`` are positions in ``level``."""
        positions = self._places(tree, level)
        rows = np.flatnonzero(
            self.drawn & reduce(or_, (positions == node for node in nodes))
        )
        if len(nodes) == 1:
            return {nodes[0]: rows}
        rows, nodes = rows.take(positions.take(rows).argsort(kind="stable")), sorted(
            nodes
        )
        starts = positions.take(rows).searchsorted(np.array(nodes[1:], positions.dtype))
        return dict(zip(nodes, np.split(rows, starts), strict=True))

    def _places(self, tree: Forest, level: int) -> np.ndarray:
        """Return each row's node position in a level. Comparing a whole byte column is cheaper than gathering rows."""
        n_rows = len(self.residuals)
        right_masks = np.zeros((level, -(-n_rows // 8)), np.uint8)
        stack = [(0, 0, np.full(right_masks.shape[1], 255, np.uint8))]
        while stack:
            depth, node, node_mask = stack.pop()
            node_index = 0, 2**depth - 1 + node
            if depth == level or tree.cuts[node_index] == LAST_BIN:
                continue
            missing_right, feature = divmod(tree.columns[node_index], len(self.bins))
            goes_right = self.bins[feature] > tree.cuts[node_index]
            if not missing_right:
                goes_right &= self.bins[feature] < self.n_bins - 1
            right = node_mask & _lookup_packed_bits(
                goes_right, self.codes[self.bundles[feature]]
            )
            right_masks[depth] |= right
            stack += (depth + 1, 2 * node, node_mask ^ right), (
                depth + 1,
                2 * node + 1,
                right,
            )
        positions = np.zeros(n_rows, np.min_scalar_type(2**level - 1))
        for right_mask in right_masks:
            positions += positions
            positions += np.unpackbits(right_mask, count=n_rows)
        return positions


def _lookup_packed_bits(
    lookup_table: np.ndarray, codes: np.ndarray
) -> np.ndarray | int:
    """Look up each code in a boolean table and return packed bits, or a single byte if the table is constant."""
    boundaries = np.flatnonzero(lookup_table[1:] != lookup_table[:-1]).tolist()
    if len(boundaries) > _MAX_COMPARISONS and codes.itemsize == 1:
        return np.packbits(
            np.frombuffer(
                bytearray(codes).translate(lookup_table.tobytes().ljust(_MAX_CODES)),
                bool,
            )
        )
    return reduce(
        xor,
        (np.packbits(codes > boundary) for boundary in boundaries),
        255 * int(lookup_table[0]),
    )
