"""Tests for routing a block's rows to tree nodes."""

import tracemalloc

import numpy as np
import pytest

from panelcast.models.forest import LAST_BIN, Forest, with_missing_low_and_high
from panelcast.models.histograms import Block


@pytest.mark.parametrize("depth, n_bins", [(6, 66), (10, 257)])
def test_routes_rows_to_leaves_without_allocating_row_indices(depth, n_bins):
    rng, n_rows = np.random.default_rng(4), 100_000
    bins_per_feature = (
        range(n_bins),
        range(n_bins),
        [3, 20, 30, 40, n_bins - 1],
        [1, 50],
    )
    binned = np.array([rng.choice(bins, n_rows) for bins in bins_per_feature], np.int16)
    tree = Forest.without_splits(1, depth)
    tree.columns[:], tree.cuts[:] = (
        rng.integers(high, size=2**depth - 1) for high in (8, n_bins - 2)
    )
    tree.cuts[0, -3:], tree.values[:] = LAST_BIN, np.arange(2**depth)
    (leaves,) = tree.leaves(
        with_missing_low_and_high(np.where(binned == n_bins - 1, np.nan, binned))
    )
    block = Block.of(0, 0, n_bins, binned, np.zeros(n_rows))

    tracemalloc.start()
    try:
        residuals = block.after(tree).residuals
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(residuals, -leaves)
    assert peak_bytes < 3 * residuals.nbytes

    node_indices = list(range(2**depth))[::-3]
    counts = block.histograms(tree, depth, node_indices)[:, 0, 0].sum(axis=1)
    np.testing.assert_array_equal(
        counts, np.bincount(leaves, minlength=2**depth)[node_indices]
    )
