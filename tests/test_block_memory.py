"""Tests for a block's memory usage while building histograms and routing rows."""

import tracemalloc

import numpy as np

from panelcast.models.forest import Forest
from panelcast.models.histograms import Block


def test_root_histogram_does_not_copy_bin_codes():
    rng = np.random.default_rng(6)
    binned = rng.integers(66, size=(120, 50_000), dtype=np.int16)
    labels = rng.integers(-99, 99, 50_000) / 4
    block = Block.of(0, 0, 66, binned, labels).redrawn(0.8, 42)

    tracemalloc.start()
    try:
        ((counts, sums),) = block.histograms(Forest.without_splits(1, 1), 0, [0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        counts, [np.bincount(bins, minlength=66) for bins in binned[:, block.drawn]]
    )
    np.testing.assert_array_equal(
        sums,
        [np.bincount(bins, labels[block.drawn], 66) for bins in binned[:, block.drawn]],
    )
    assert peak_bytes < block.codes.nbytes * 0.7
