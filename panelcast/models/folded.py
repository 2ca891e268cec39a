"""A materialized training matrix with its folds, and per-fold statistics computed in shared scans."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import KEY, SALES
from panelcast.models.buckets import count_buckets, count_values
from panelcast.models.cells import Scan, ChunkProcessor, make_scan
from panelcast.models.moments import Moments, collect_moments
from panelcast.models.packed import PackedRows
from panelcast.operators.folds import REFIT, Folds
from panelcast.operators.quantiles import (
    ExpandingGroups,
    exact_quantiles,
    quantile_ranges,
)

# Fill value for a feature that is null in all training rows.
DEFAULT_FILL = 0.0
NO_FOLDS = Folds(order=(), starts=())


def fold_column(name: str, fold: int) -> str:
    """Return the column name for the fold-specific version of a feature."""
    return f"{name}_in_fold_{fold}"


class LabelStats(NamedTuple):
    """Row count and mean label for a set of rows.

    ``offset`` is 0 clamped to the range of the labels. Centering sums of squares on it avoids catastrophic
    cancellation for labels far from 0, and unlike the mean it does not depend on summation order.
    """

    n_rows: int
    mean: float
    offset: float


@dataclass(frozen=True)
class FoldedMatrix:
    """Labelled rows that are scanned repeatedly, together with their cross-validation folds.

    A feature that is itself fitted on training data has one :func:`fold_column` per fold, which replaces
    it in that fold. ``packed`` holds the same rows as packed series, which tasks read much faster.
    """

    rows: DataFrame
    folds: Folds = NO_FOLDS
    packed: PackedRows | None = None

    def training_rows(self, fold: int) -> DataFrame:
        return self._as_seen_by(fold).filter(self.folds.trains(fold))

    def scored_rows(self, fold: int) -> DataFrame:
        return self._as_seen_by(fold).filter(self.folds.scores(fold))

    def scan(
        self,
        training: int = REFIT,
        scored: Sequence[int] = (REFIT,),
        seen_by: int | None = None,
    ) -> Scan:
        """Create a scan, grouped by block, of the rows that fold ``training`` trains on and any ``scored`` fold scores.

        Defaults to all rows. If ``seen_by`` is set, feature names resolve to that fold's fold-specific columns.
        """

        def scan(
            columns: Sequence[str],
            func: ChunkProcessor,
            schema: str,
            keep: Sequence[str] = (),
        ) -> DataFrame:
            columns = columns if seen_by is None else self.columns_of(columns, seen_by)
            if (
                self.packed
                and set(keep) <= {*KEY, SALES}
                and set(columns) <= set(self.rows.columns)
            ):
                return self.packed.scan(
                    self.folds, training, scored, columns, func, schema, keep
                )
            df = self.rows.filter(
                self.folds.trains(training)
                & reduce(or_, map(self.folds.scores, scored))
            )
            return make_scan(df, self.folds.block())(columns, func, schema, keep)

        return scan

    def training_scan(self, fold: int) -> Scan:
        return self.scan(training=fold, seen_by=fold)

    def scored_scan(self, fold: int) -> Scan:
        return self.scan(scored=[fold], seen_by=fold)

    def columns_of(self, names: Sequence[str], fold: int) -> list[str]:
        """Resolve feature names to column names, using the fold-specific column where one exists."""
        available = set(self.rows.columns)
        return [
            fold_column(name, fold) if fold_column(name, fold) in available else name
            for name in names
        ]

    def medians(
        self, features: Sequence[str], folds: Sequence[int]
    ) -> dict[int, list[float]]:
        """Compute the exact median of each feature over each fold's training rows. All folds share two scans."""
        sources = {fold: self.columns_of(features, fold) for fold in folds}
        return self._medians(sources)

    def range_tops(
        self, features: Sequence[str], folds: Sequence[int], n_ranges: int
    ) -> dict[int, list[list[float]]]:
        """Compute each feature's :func:`quantile_ranges` over each fold's training rows. All folds share two scans."""
        sources = {fold: self.columns_of(features, fold) for fold in folds}
        return self._learn(
            sources,
            partial(
                quantile_ranges,
                columns=_distinct_source_columns(sources),
                n_ranges=n_ranges,
            ),
            "tops",
            [],
        )

    def training_labels(self, folds: Sequence[int]) -> dict[int, LabelStats]:
        """Compute label statistics over each fold's training rows. All folds share one scan."""
        aggregates = F.count("*"), F.sum(SALES), F.min(SALES), F.max(SALES)
        block_stats = sorted(
            self.rows.groupBy(self.folds.block().alias("block"))
            .agg(*aggregates)
            .collect()
        )
        label_stats = {}
        for fold in folds:
            training = [
                stats
                for block, *stats in block_stats
                if block <= self.folds.last_training_block(fold)
            ]
            if not training:
                raise ValueError("There are no rows to learn from.")
            counts, sums, lows, highs = zip(*training, strict=True)
            label_stats[fold] = LabelStats(
                sum(counts),
                sum(sums) / sum(counts),
                min(max(0.0, min(lows)), max(highs)),
            )
        return label_stats

    def filled_moments(
        self, columns: Sequence[str], folds: Sequence[int]
    ) -> dict[int, Moments]:
        """Compute the moments of each fold's training rows, imputing nulls with that fold's medians."""
        sources = {fold: self.columns_of(columns, fold) for fold in folds}
        source_cols = _distinct_source_columns(sources)
        blocks, buckets_df = collect_moments(self.scan(), source_cols)
        if REFIT not in folds:
            # A fold's model scores only rows of this matrix, so a column without nulls needs no median.
            cols_with_nulls = [
                i
                for i in range(len(source_cols))
                if any(block.has_gaps[i] for block in blocks.values())
            ]
            buckets_df = buckets_df.filter(F.col("column_index").isin(cols_with_nulls))
        medians = self._medians(sources, buckets_df)

        moments = {}
        for fold, names in sources.items():
            training = [
                blocks[block]
                for block in sorted(blocks)
                if block <= self.folds.last_training_block(fold)
            ]
            if not training:
                raise ValueError("There are no rows to learn from.")
            fold_moments = reduce(Moments.merged, training).take(
                [source_cols.index(name) for name in names]
            )
            moments[fold] = fold_moments.refilled(np.array(medians[fold]))
        return moments

    def _medians(
        self, sources: dict[int, list[str]], counted: DataFrame | None = None
    ) -> dict[int, list[float]]:
        stats_func = partial(
            exact_quantiles, columns=_distinct_source_columns(sources), shares=[0.5]
        )
        return self._learn(sources, stats_func, "quantile", DEFAULT_FILL, counted)

    def _learn[T](
        self,
        sources: dict[int, list[str]],
        stats_func: Callable[..., DataFrame],
        stat_name: str,
        default: T,
        counted: DataFrame | None = None,
    ) -> dict[int, list[T]]:
        """Run ``stats_func`` over the expanding training windows and return ``stat_name`` per fold and column."""
        last_blocks = {fold: self.folds.last_training_block(fold) for fold in sources}
        training_df = self._in_training_blocks(
            self.rows, self.folds.block(), list(sources)
        )
        with_block = partial(
            self._in_training_blocks,
            block=F.col("group").cast("int"),
            folds=list(sources),
        )
        if self.packed:
            scan = self.scan(training=max(last_blocks, key=last_blocks.get))
            columns = _distinct_source_columns(sources)
            counted = count_buckets(scan, columns) if counted is None else counted
            stats_func = partial(
                stats_func,
                values_in=lambda ranges: with_block(
                    count_values(scan, columns, ranges)
                ),
            )
        if counted is not None:
            stats_func = partial(stats_func, counted=with_block(counted))
        stat_rows = stats_func(
            training_df, expanding=ExpandingGroups("block", max(last_blocks.values()))
        ).collect()
        stats = {(row.block, row.column_name): row[stat_name] for row in stat_rows}
        return {
            fold: [stats.get((last_blocks[fold], name), default) for name in names]
            for fold, names in sources.items()
        }

    def _in_training_blocks(
        self, df: DataFrame, block: Column, folds: Sequence[int]
    ) -> DataFrame:
        """Add a ``block`` column, merging blocks that all folds train on and dropping those that none train on."""
        last_blocks = list(map(self.folds.last_training_block, folds))
        first, last = min(last_blocks), max(last_blocks)
        return df.withColumn("block", F.greatest(block, F.lit(first))).filter(
            f"block <= {last}"
        )

    def _as_seen_by(self, fold: int) -> DataFrame:
        sources = zip(
            self.rows.columns, self.columns_of(self.rows.columns, fold), strict=True
        )
        return self.rows.withColumns(
            {name: F.col(source) for name, source in sources if source != name}
        )


def _distinct_source_columns(sources: dict[int, list[str]]) -> list[str]:
    return list(dict.fromkeys(name for names in sources.values() for name in names))
