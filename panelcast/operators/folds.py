"""Expanding-window cross-validation folds, split by position in the sorted table or by date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, SERIES
from panelcast.operators.ordering import with_row_position
from panelcast.sources.tables import create_local_dataframe

N_SPLITS = 5
# The fold number of the final fit, which trains on all rows and scores all rows.
REFIT = 0


@dataclass(frozen=True)
class Folds:
    """Consecutive blocks of rows: block 0, then one block per fold. Each fold trains on all earlier blocks.

    Only the start key of each fold is stored. Fold membership is then a comparison with literals, which
    avoids a join and lets a scan of a sorted table skip the other folds' files.
    """

    order: tuple[str, ...]
    starts: tuple[tuple, ...]

    @property
    def numbers(self) -> list[int]:
        return list(range(1, len(self.starts) + 1))

    def block(self) -> Column:
        """Return an expression for each row's block number."""
        block = F.lit(len(self.starts))
        for fold in reversed(self.numbers):
            block = F.when(self.trains(fold), fold - 1).otherwise(block)
        return block

    def last_training_block(self, fold: int) -> int:
        return len(self.starts) if fold == REFIT else fold - 1

    def trains(self, fold: int) -> Column:
        """Return a predicate that selects the fold's training rows."""
        return (
            F.lit(True)
            if fold == REFIT
            else F.expr(_precedes_key_sql(self.order, self.starts[fold - 1]))
        )

    def scores(self, fold: int) -> Column:
        """Return a predicate that selects the fold's validation rows."""
        if fold == REFIT:
            return F.lit(True)
        at_or_after_start = ~self.trains(fold)
        return (
            at_or_after_start
            if fold == len(self.starts)
            else at_or_after_start & self.trains(fold + 1)
        )

    def pick(
        self, keys: pa.RecordBatch, train_fold: int, validation_folds: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's block numbers and a mask of ``train_fold`` training rows scored by any of ``validation_folds``."""
        all_true = np.ones(len(keys), bool)
        blocks = np.full(len(keys), len(self.starts))
        train_masks = {REFIT: all_true}
        validation_masks = {REFIT: all_true}
        for fold in reversed(self.numbers):
            before_start = _keys_precede(keys, self.order, self.starts[fold - 1])
            train_masks[fold] = np.asarray(before_start.fill_null(False))
            validation_masks[fold] = ~np.asarray(
                before_start.fill_null(True)
            ) & train_masks.get(fold + 1, all_true)
            blocks[train_masks[fold]] = fold - 1
        return blocks, train_masks[train_fold] & np.any(
            [validation_masks[fold] for fold in validation_folds], axis=0
        )


def fold_starts(count: int, n_splits: int, unit: str) -> range:
    """Return the start offsets of folds 1 to ``n_splits`` in ``count`` ordered items. Block 0 gets the remainder."""
    if n_splits < 1:
        raise ValueError(f"Cross-validation needs at least one fold, not {n_splits}.")
    fold_size = count // (n_splits + 1)
    if fold_size == 0:
        raise ValueError(
            f"{n_splits} folds need at least {n_splits + 1} {unit}, but there are only {count}."
        )
    return range(count - n_splits * fold_size, count, fold_size)


def folds_by_position(df: DataFrame, n_splits: int = N_SPLITS) -> Folds:
    """Build folds with equal row counts, ordered by store, department and date.

    These validate a model on later *stores*, over dates it has trained on. To validate on later weeks, use
    :func:`folds_by_date`. Cumulative series sizes identify the series in which each fold starts, so the
    rows are neither sorted nor shuffled. ``df`` is scanned twice and should be materialized.
    """
    series_sizes, count = with_row_position(
        df.groupBy(*SERIES).agg(F.count("*").alias("size")), SERIES, "size"
    )
    starts = fold_starts(count, n_splits, "rows")
    contains_fold_start = " OR ".join(
        f"{start}L - row_position BETWEEN 0 AND size - 1" for start in starts
    )
    offsets = {
        (row.store, row.dept): row.row_position
        for row in series_sizes.filter(contains_fold_start).collect()
    }
    is_boundary_series = " OR ".join(
        f"store = {store}L AND dept = {dept}L" for store, dept in offsets
    )
    keys = sorted(map(tuple, df.filter(is_boundary_series).select(KEY).collect()))
    by_series = groupby(keys, lambda key: key[:2])
    key_by_position = {
        position: key
        for series, series_keys in by_series
        for position, key in enumerate(series_keys, offsets[series])
    }
    return Folds(tuple(KEY), tuple(key_by_position[start] for start in starts))


def folds_by_date(df: DataFrame, n_splits: int = N_SPLITS) -> Folds:
    """Build folds with equal date counts, where every training date precedes every validation date."""
    dates = distinct_dates(df)
    return Folds(
        (DATE,),
        tuple((dates[start],) for start in fold_starts(len(dates), n_splits, "dates")),
    )


def before_holdout(df: DataFrame, n_splits: int = N_SPLITS) -> Column:
    """Return a predicate for rows before the last date fold. It is always true if there are too few dates to split."""
    return earlier_than(holdout_start(df, n_splits))


def holdout_start(df: DataFrame, n_splits: int = N_SPLITS) -> date | None:
    """Return the start date of the last date fold, or None if there are too few dates to split."""
    dates = distinct_dates(df)
    holdout_size = len(dates) // (n_splits + 1)
    return dates[-holdout_size] if holdout_size else None


def earlier_than(cutoff: date | None) -> Column:
    """Return a predicate for rows dated before ``cutoff``. It is always true if ``cutoff`` is None."""
    return F.lit(True) if cutoff is None else F.col(DATE) < cutoff


def distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct dates. The result is bounded by the date range, regardless of table size."""
    return sorted(row[0] for row in df.select(DATE).distinct().collect())


def assign_positional_folds(df: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    """Add each row's ``row_position`` in key order and the corresponding ``fold``."""
    indexed, count = with_row_position(df, KEY)
    return indexed.withColumn(
        "fold", _fold_for_position("row_position", fold_starts(count, n_splits, "rows"))
    )


def assign_date_folds(
    df: DataFrame, dates: Sequence[date], n_splits: int = N_SPLITS
) -> DataFrame:
    """Add ``date_position``, the index of each row's date in the sorted ``dates``, and the corresponding ``fold``."""
    starts = fold_starts(len(dates), n_splits, "dates")
    positions = create_local_dataframe(
        df.sparkSession, enumerate(dates), f"date_position int, {DATE} date"
    )
    fold_lookup = positions.withColumn(
        "fold", _fold_for_position("date_position", starts)
    )
    return df.join(fold_lookup, DATE).select(*df.columns, "date_position", "fold")


def audit_leakage(df: DataFrame, schemes: dict[str, Folds]) -> DataFrame:
    """Per scheme and fold, count validation rows on or before the last training date, and those from unseen series."""
    blocks = [
        F.struct(F.lit(name).alias("scheme"), folds.block().alias("fold"))
        for name, folds in schemes.items()
    ]
    assigned = df.select(*KEY, F.inline(F.array(*blocks)))

    train_window = (
        Window.partitionBy("scheme")
        .orderBy("fold")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    overlap = (
        assigned.groupBy("scheme", "fold", DATE)
        .count()
        .withColumns(
            {
                "n_train": F.sum("count").over(train_window),
                "last_train_date": F.max(DATE).over(train_window),
            }
        )
        .filter("fold > 0")
        .groupBy("scheme", "fold")
        .agg(
            F.max("n_train").alias("n_train"),
            F.sum("count").alias("n_scored"),
            F.max("last_train_date").alias("last_train_date"),
            F.min(DATE).alias("first_scored_date"),
            F.sum(F.expr(f"IF({DATE} <= last_train_date, count, 0)")).alias(
                "n_not_later"
            ),
        )
    )
    # A series counts as unseen only in the first block it appears in.
    unseen = (
        assigned.groupBy("scheme", *SERIES, "fold")
        .count()
        .groupBy("scheme", *SERIES)
        .agg(F.min("fold").alias("fold"), F.min_by("count", "fold").alias("count"))
        .groupBy("scheme", "fold")
        .agg(F.sum("count").alias("n_unseen"))
    )
    return overlap.join(unseen, ["scheme", "fold"], "left").fillna({"n_unseen": 0})


def _fold_for_position(position_col: str, starts: range) -> Column:
    return F.expr(
        f"int(IF({position_col} < {starts.start}, 0, 1 + ({position_col} - {starts.start}) DIV {starts.step}))"
    )


def _keys_precede(
    keys: pa.RecordBatch, columns: Sequence[str], key: Sequence[int | date]
) -> pa.BooleanArray:
    """Evaluate the :func:`_precedes_key_sql` predicate on an Arrow batch, with the same null semantics."""
    less = pc.less(keys[columns[0]], key[0])
    if len(columns) == 1:
        return less
    equal = pc.equal(keys[columns[0]], key[0])
    return pc.or_kleene(
        less, pc.and_kleene(equal, _keys_precede(keys, columns[1:], key[1:]))
    )


def _precedes_key_sql(columns: Sequence[str], key: Sequence[int | date]) -> str:
    """Build a SQL predicate for rows that sort before ``key``, expanded per column for Parquet predicate pushdown."""
    literal = f"DATE '{key[0]}'" if isinstance(key[0], date) else f"{key[0]:d}L"
    if len(columns) == 1:
        return f"{columns[0]} < {literal}"
    return f"({columns[0]} < {literal} OR {columns[0]} = {literal} AND {_precedes_key_sql(columns[1:], key[1:])})"
