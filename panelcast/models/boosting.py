"""Distributed histogram-based gradient boosting on binned features.

Trees are trained sequentially: every split is chosen on the residuals of all previously completed trees.
As in MLlib, the first tree has weight 1 and later trees are scaled by the learning rate.

Each tree level runs as one Spark job shared by all fits. Histograms are aggregated only for the smaller of two
sibling nodes; the other's is obtained by subtraction from the parent. Training rows stay on the executors.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from panelcast.models.forest import LAST_BIN, Forest
from panelcast.models.histograms import Block
from panelcast.session import reuse_freed_memory
from panelcast.sources.folders import RollingCheckpoint

_MAX_DEPTH = 10
_BLOCK_ROWS = 250_000
# Tasks shared by several fits stream their blocks, so the only constraint is the size of a cached partition.
_SHARED_TASK_ROWS = 4_000_000
# Checkpoint interval, in trees. Truncates the residuals' lineage, which is serialized with every job.
_CHECKPOINT_TREES = 20
# Above this many tasks, histograms are merged on the executors before being sent to the driver.
_COLLECTED_TASKS = 128


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters and the ``importance`` metric used to rank features.

    Each tree samples ``row_share`` of the rows, and each split samples ``input_share`` of the features. With
    ``keep_missing``, each split learns a default direction for nulls; otherwise they are imputed with training medians.
    """

    n_estimators: int
    max_depth: int
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 1.0
    min_leaf_rows: int = 1
    keep_missing: bool = False
    importance: Literal["gain", "splits"] = "gain"
    max_bins: int = 64
    seed: int = 42

    def __post_init__(self):
        if min(self.n_estimators, self.min_leaf_rows) < 1:
            raise ValueError("n_estimators and min_leaf_rows must be at least 1.")
        if not 1 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"max_depth must be from 1 to {_MAX_DEPTH}, not {self.max_depth}."
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.input_share)
        ):
            raise ValueError(
                "learning_rate, row_share and input_share must be above 0 and at most 1."
            )
        if not 3 <= self.max_bins <= LAST_BIN:
            raise ValueError(
                f"max_bins must be from 3 to {LAST_BIN}, not {self.max_bins}."
            )

    @property
    def missing_bin(self) -> int:
        """Bin index for nulls. Finite values use the bins below ``max_bins``, and infinity uses bin ``max_bins``."""
        return self.max_bins + 1


def fit_boosted_forests(
    train_dfs: Sequence[DataFrame], row_counts: Sequence[int], settings: TreeSettings
) -> list[Forest]:
    """Fit one ensemble per DataFrame of ``label``, ``bins`` and a random ``lot``. Split thresholds are bin indices.

    ``row_counts`` gives the size of each DataFrame and is used to balance the fits across cores.
    """
    spark = train_dfs[0].sparkSession
    checkpoint = RollingCheckpoint(spark)
    blocks = _rebalance_blocks(
        [_to_block_rdd(df, fit_id, settings) for fit_id, df in enumerate(train_dfs)],
        row_counts,
    )
    previous_blocks, trees_by_round = blocks, []
    try:
        for number in range(settings.n_estimators):
            previous_blocks, blocks = blocks, blocks.map(
                _make_block_updater(
                    trees_by_round[-1] if trees_by_round else [], number, settings
                )
            )
            # PySpark compresses blocks at the other storage levels, so every job would have to decompress them.
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if number % _CHECKPOINT_TREES == 0:
                checkpoint.move_to(blocks)
            trees_by_round.append(
                _grow(
                    blocks,
                    [_TreeBuilder(number, settings) for _ in train_dfs],
                    settings.max_depth,
                )
            )
            previous_blocks.unpersist()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
        checkpoint.remove()
    return [
        Forest(*map(np.concatenate, zip(*trees, strict=True)))
        for trees in zip(*trees_by_round, strict=True)
    ]


class _TreeBuilder:
    """Builds one tree level by level. ``wanted`` holds the within-level indices of the next nodes to aggregate."""

    def __init__(self, number: int, settings: TreeSettings):
        self.tree = Forest.without_splits(1, settings.max_depth)
        self.wanted = [0]
        self._parents: dict[int, np.ndarray] = {}
        self._settings = settings
        self._rate = settings.learning_rate if number else 1.0
        self._chance = np.random.default_rng([settings.seed % 2**64, number])

    def split(self, level: int, histograms: np.ndarray) -> None:
        node_histograms = dict(zip(self.wanted, histograms, strict=True))
        if level:
            node_histograms |= {
                idx ^ 1: self._parents[idx // 2] - hist
                for idx, hist in node_histograms.items()
            }
        else:
            n_rows, residual_sum = node_histograms[0][:, 0].sum(axis=1)
            self.tree.values[0, 0] = self._rate * residual_sum / max(n_rows, 1)
        self._parents, self.wanted = node_histograms, []
        for node_idx in sorted(node_histograms):
            self._split_node(level, node_idx, node_histograms[node_idx])

    def _split_node(self, level: int, node_idx: int, histogram: np.ndarray) -> None:
        settings = self._settings
        n_features = histogram.shape[1]
        feature_idx = np.sort(
            self._chance.permutation(n_features)[
                : math.ceil(settings.input_share * n_features)
            ]
        )
        # Histogram subtraction leaves rounding errors in empty bins.
        histogram = np.where(histogram[0] > 0, histogram, 0.0)[:, feature_idx]
        cumulative = histogram[..., :-2].cumsum(axis=2)
        missing = histogram[..., -1:]
        has_missing = missing[0, :, 0] > 0
        columns = np.concatenate([feature_idx, n_features + feature_idx[has_missing]])
        n_left, sum_left = np.concatenate(
            [cumulative + missing, cumulative[:, has_missing]], axis=1
        )
        n_rows, residual_sum = histogram[:, 0].sum(axis=1)
        n_right = n_rows - n_left
        mean_left = sum_left / np.maximum(n_left, 1)
        mean_right = (residual_sum - sum_left) / np.maximum(n_right, 1)
        gains = n_left * n_right / max(n_rows, 1) * np.square(mean_left - mean_right)
        gains[np.minimum(n_left, n_right) < settings.min_leaf_rows] = 0
        # Take the first split within tolerance of the best gain, so ties do not depend on summation order.
        best = np.unravel_index(
            np.argmax(gains >= gains.max() * (1 - 1e-12)), gains.shape
        )
        if not gains[best] > 0 or math.isclose(
            mean_left[best], mean_right[best], rel_tol=1e-12
        ):
            return
        slot = 0, 2**level - 1 + node_idx
        self.tree.columns[slot], self.tree.cuts[slot], self.tree.gains[slot] = (
            columns[best[0]],
            best[1],
            gains[best],
        )
        for child_idx, mean in enumerate(
            (mean_left[best], mean_right[best]), 2 * node_idx
        ):
            self.tree.values[0, child_idx << (settings.max_depth - level - 1)] = (
                self._rate * mean
            )
        self.wanted.append(2 * node_idx + int(n_right[best] < n_left[best]))


def _grow(blocks: RDD, trees: Sequence[_TreeBuilder], depth: int) -> list[Forest]:
    """Run one boosting round and return the new tree for each fit."""
    for level in range(depth):
        requests = {
            fit_id: (builder.tree, level, builder.wanted)
            for fit_id, builder in enumerate(trees)
            if builder.wanted
        }
        if not requests:
            break
        partials = blocks.mapPartitions(partial(_sum_partition_histograms, requests))
        use_tree_reduce = blocks.getNumPartitions() > _COLLECTED_TASKS
        for fit_id, histograms in (
            partials.treeReduce(_merge_histograms)
            if use_tree_reduce
            else reduce(_merge_histograms, partials.collect())
        ).items():
            trees[fit_id].split(level, histograms)
    return [builder.tree for builder in trees]


def _sum_partition_histograms(
    requests: dict[int, tuple], blocks: Iterator[Block]
) -> Iterator[dict[int, np.ndarray]]:
    _prepare_worker()
    histograms = (
        {block.fit: block.histograms(*requests[block.fit])}
        for block in blocks
        if block.fit in requests
    )
    yield reduce(_merge_histograms, histograms, {})


def _prepare_worker() -> None:
    reuse_freed_memory()
    _freeze_imports(len(sys.modules))


@cache
def _freeze_imports(n_modules: int) -> None:
    """Exclude a worker's long-lived objects from garbage collection, rerunning only after new imports.

    PySpark runs the GC after every task, and scanning the imported libraries takes longer than computing a tree level.
    """
    gc.unfreeze()
    gc.collect()
    gc.freeze()


def _merge_histograms(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return left | {
        fit_id: left[fit_id] + sums if fit_id in left else sums
        for fit_id, sums in right.items()
    }


def _make_block_updater(
    previous_trees: Sequence[Forest], number: int, settings: TreeSettings
) -> Callable[[Block], Block]:
    """Return a map function that updates a block's residuals and resamples its rows for boosting round ``number``."""
    sample_fraction = settings.row_share
    seed = settings.seed

    def update_block(block: Block) -> Block:
        reuse_freed_memory()
        return (
            block.after(previous_trees[block.fit]) if previous_trees else block
        ).redrawn(sample_fraction, seed, number)

    return update_block


def _rebalance_blocks(block_rdds: Sequence[RDD], row_counts: Sequence[int]) -> RDD:
    """Union the blocks of all fits and, if needed, repartition them into contiguous ranges of similar row count.

    Each level then runs one task per core instead of one per core per fit, and each task returns histograms
    for only a few fits.
    """
    sc = block_rdds[0].context
    total_rows = sum(row_counts)
    n_tasks = sc.defaultParallelism * math.ceil(
        total_rows / (sc.defaultParallelism * _SHARED_TASK_ROWS)
    )
    if (
        len(block_rdds) == 1
        or sum(blocks.getNumPartitions() for blocks in block_rdds) <= n_tasks
    ):
        return sc.union(block_rdds)

    def assign_partitions(
        first_row: int,
        partition_rows: float,
        partition_idx: int,
        blocks: Iterator[Block],
    ) -> Iterator[tuple[int, Block]]:
        row_offset = first_row + partition_idx * partition_rows
        for block in blocks:
            yield min(
                int((row_offset + len(block.residuals) / 2) * n_tasks / total_rows),
                n_tasks - 1,
            ), block
            row_offset += len(block.residuals)

    keyed_rdds = [
        blocks.mapPartitionsWithIndex(
            partial(assign_partitions, end - n_rows, n_rows / blocks.getNumPartitions())
        )
        for blocks, n_rows, end in zip(
            block_rdds, row_counts, accumulate(row_counts), strict=True
        )
    ]
    return sc.union(keyed_rdds).partitionBy(n_tasks, int).values()


def _to_block_rdd(df: DataFrame, fit_id: int, settings: TreeSettings) -> RDD:
    n_bins = settings.missing_bin + 1

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        block_size = math.ceil(len(table) / math.ceil(len(table) / _BLOCK_ROWS))
        for start in range(0, len(table), block_size):
            chunk = table.slice(start, block_size)
            bins = chunk["bins"].combine_chunks().flatten().to_numpy()
            labels = chunk["label"].to_numpy()
            yield pa.record_batch(
                {
                    "lot": [chunk["lot"][0]],
                    "bins": [bins.tobytes()],
                    "labels": [labels.tobytes()],
                }
            )

    def deserialize_block(row: Row) -> Block:
        labels = np.frombuffer(row.labels)
        bins = np.frombuffer(row.bins, np.int16).reshape(len(labels), -1).T
        return Block.of(fit_id, row.lot, n_bins, bins, labels)

    return df.mapInArrow(
        serialize_blocks, "lot bigint, bins binary, labels binary"
    ).rdd.map(deserialize_block)
