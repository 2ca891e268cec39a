"""Column means and cross-products: the sufficient statistics for standardization and least squares.

Each task reduces its partition to one small matrix per group with NumPy, and the matrices are then merged.
Missing-value indicators are included as extra columns, so the fill values can be chosen afterwards.
A single pass therefore covers every fold, penalty and feature subset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from panelcast.models.buckets import BUCKET_SCHEMA, BucketCounts, explode_buckets
from panelcast.models.cells import Chunk, Scan, read_chunk
from panelcast.operators.partials import tree_aggregate
from panelcast.operators.reshape import as_array
from panelcast.sources.sinks import COMPACT_WRITE_OPTIONS, materialize

_MOMENTS_SCHEMA = "group bigint, moments binary"
# Maximum number of groups whose moments a task buffers before flushing.
_MAX_OPEN_GROUPS = 512


class Moments(NamedTuple):
    """Summary statistics for ``n_rows`` rows of d columns, with missing values imputed with ``fill``.

    ``mean`` and ``scatter``, the summed products of deviations from the mean, cover 2d columns: the
    values, then their 0/1 missing indicators. ``low`` and ``high`` are the min and max of non-missing values.
    """

    n_rows: int
    fill: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> Moments:
        """Compute the moments of an array of shape (n_columns, n_rows). NaN values are treated as missing."""
        n_cols, n_rows = cells.shape
        missing = np.isnan(cells)
        low = np.fmin.reduce(cells, axis=1)
        high = np.fmax.reduce(cells, axis=1)
        # Using an observed value as the placeholder keeps the products small and later re-imputation precise.
        fill = np.where(np.isnan(low), 0.0, low)
        cols_with_nulls = np.flatnonzero(missing.any(axis=1))
        active = np.concatenate([np.arange(n_cols), n_cols + cols_with_nulls])
        deviations = np.vstack(
            [np.where(missing, fill[:, None], cells), missing[cols_with_nulls]]
        )
        mean = np.zeros(2 * n_cols)
        scatter = np.zeros((2 * n_cols, 2 * n_cols))
        mean[active] = deviations.mean(axis=1)
        deviations -= mean[active, None]
        scatter[np.ix_(active, active)] = deviations @ deviations.T
        return cls(n_rows, fill, low, high, mean, scatter)

    def refilled(self, fill: np.ndarray) -> Moments:
        """Return the moments of the same rows with missing values imputed with ``fill`` instead."""
        n_cols, shift = len(fill), fill - self.fill
        mean = self.mean.copy()
        scatter = self.scatter.copy()
        mean[:n_cols] += shift * mean[n_cols:]
        scatter[:n_cols] += shift[:, None] * scatter[n_cols:]
        scatter[:, :n_cols] += shift * scatter[:, n_cols:]
        return self._replace(fill=fill, mean=mean, scatter=scatter)

    def merged(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows using the pairwise update of Chan, Golub and LeVeque."""
        fill = np.where(np.isnan(self.low), other.fill, self.fill)
        left = self.refilled(fill)
        right = other.refilled(fill)
        n_rows = left.n_rows + right.n_rows
        delta = right.mean - left.mean
        return Moments(
            n_rows,
            fill,
            np.fmin(left.low, right.low),
            np.fmax(left.high, right.high),
            left.mean + delta * (right.n_rows / n_rows),
            left.scatter
            + right.scatter
            + np.outer(delta, delta) * (left.n_rows * right.n_rows / n_rows),
        )

    def take(self, columns: Sequence[int]) -> Moments:
        """Return the moments of the selected columns, in the given order."""
        value_idx = np.asarray(columns)
        idx = np.concatenate([value_idx, len(self.fill) + value_idx])
        bounds = self.low[value_idx], self.high[value_idx]
        return Moments(
            self.n_rows,
            self.fill[value_idx],
            *bounds,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
        )

    @property
    def has_gaps(self) -> np.ndarray:
        return self.mean[len(self.fill) :] > 0

    @property
    def varies(self) -> np.ndarray:
        """Whether each column has at least two distinct values. Median imputation never changes this."""
        return self.low < self.high

    @property
    def center(self) -> np.ndarray:
        return np.where(self.low == self.high, self.low, self.mean[: len(self.fill)])

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 if the column is constant."""
        variance = self.scatter.diagonal()[: len(self.fill)] / self.n_rows
        return np.sqrt(np.where(self.varies & (variance > 0), variance, 1.0))

    def ridge_coefficients(self, alpha: float) -> np.ndarray:
        """Compute ridge regression coefficients for the standardized features, using the last column as the label."""
        label_idx = len(self.fill) - 1
        active = np.flatnonzero(self.varies[:label_idx])
        scale = self.scale[active]
        # Unlike Gaussian elimination, this stays stable with collinear features and a penalty far below the row count.
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.scatter[np.ix_(active, active)] / np.outer(scale, scale)
        )
        projections = eigenvectors.T @ (self.scatter[active, label_idx] / scale)
        coefficients = np.zeros(label_idx)
        coefficients[active] = eigenvectors @ (
            projections / (np.maximum(eigenvalues, 0.0) + alpha)
        )
        return coefficients

    def to_bytes(self) -> bytes:
        header = [len(self.fill), self.n_rows]
        return np.concatenate(
            [header, self.fill, self.low, self.high, self.mean, self.scatter.ravel()]
        ).tobytes()

    @classmethod
    def from_bytes(cls, packed: bytes) -> Moments:
        values = np.frombuffer(packed)
        n_cols = int(values[0])
        *vectors, scatter = np.split(
            values[2:], np.cumsum([n_cols, n_cols, n_cols, 2 * n_cols])
        )
        return cls(int(values[1]), *vectors, scatter.reshape(2 * n_cols, 2 * n_cols))


def merge_serialized_moments(parts: Iterable[bytes]) -> Moments:
    return reduce(Moments.merged, map(Moments.from_bytes, parts))


def partial_moments(df: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """Return a bounded number of serialized partial ``moments`` per ``group``, for :func:`merge_serialized_moments`.

    With many groups, this is most efficient when the input is sorted by group.
    """
    selected_df = df.select(group.cast("bigint").alias("group"), as_array(columns))
    return tree_aggregate(
        selected_df,
        _summarize_partition,
        _merge_partial_moments,
        _MOMENTS_SCHEMA,
        ["group"],
    )


def collect_moments(
    scan: Scan, columns: Sequence[str]
) -> tuple[dict[int, Moments], DataFrame]:
    """Collect the moments of a small number of groups, such as cross-validation blocks, to the driver.

    The same scan also produces their :class:`BucketCounts`, so exact medians need only one more scan.
    """
    df = materialize(
        scan(columns, _summarize_and_count, f"{_MOMENTS_SCHEMA}, {BUCKET_SCHEMA}"),
        COMPACT_WRITE_OPTIONS,
    )
    moments_df = df.filter("moments IS NOT NULL").select("group", "moments")
    parts: dict[int, list[bytes]] = {}
    for row in tree_aggregate(
        moments_df,
        lambda batches: batches,
        _merge_partial_moments,
        _MOMENTS_SCHEMA,
        ["group"],
    ).collect():
        parts.setdefault(row.group, []).append(row.moments)
    return {
        group: merge_serialized_moments(serialized)
        for group, serialized in parts.items()
    }, explode_buckets(df)


def _summarize_and_count(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    counts = BucketCounts()
    summaries = pa.Table.from_batches(_summarize(chunks, counts))
    yield from pa.concat_tables(
        [summaries, counts.to_table()], promote_options="default"
    ).to_batches()


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _summarize(map(read_chunk, batches))


def _summarize(
    chunks: Iterator[Chunk], counts: BucketCounts | None = None
) -> Iterator[pa.RecordBatch]:
    summaries: dict[int, Moments] = {}

    def flush() -> pa.RecordBatch:
        groups = pa.array(list(summaries), pa.int64())
        serialized = pa.array(
            [summary.to_bytes() for summary in summaries.values()], pa.binary()
        )
        summaries.clear()
        return pa.record_batch({"group": groups, "moments": serialized})

    for chunk in chunks:
        for group, cells in chunk.by_group():
            if counts:
                counts.add(group, cells)
            summary = Moments.of(cells)
            summaries[group] = (
                summaries[group].merged(summary) if group in summaries else summary
            )
            if len(summaries) >= _MAX_OPEN_GROUPS:
                yield flush()
    yield flush()


def _merge_partial_moments(parts: pa.Table) -> pa.Table:
    merged = merge_serialized_moments(parts["moments"].to_pylist())
    return pa.table({"group": parts["group"][:1], "moments": [merged.to_bytes()]})
