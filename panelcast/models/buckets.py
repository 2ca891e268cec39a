"""NumPy implementations of the two passes of :func:`panelcast.operators.quantiles.exact_quantiles`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.cells import Chunk, Scan
from panelcast.operators.quantiles import COARSE_FACTOR, MAX_BUCKET_VALUE

BUCKET_SCHEMA = (
    "column_index int, n array<bigint>, low array<double>, high array<double>"
)
_BUFFERED_ROWS = 100_000
_BUFFERED_VALUES = 2_000_000


class BucketCounts:
    """Accumulates the count (``n``), min (``low``) and max (``high``) of each coarse bucket, by group and column."""

    def __init__(self):
        self._buckets: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
        self._waiting: dict[int, list[np.ndarray]] = {}
        self._n_waiting = 0

    def add(self, group: int, cells: np.ndarray) -> None:
        """Add an array of shape (n_columns, n_rows) to the group's counts. NaN values are treated as missing."""
        self._waiting.setdefault(group, []).append(cells)
        self._n_waiting += cells.shape[1]
        if self._n_waiting >= _BUFFERED_ROWS:
            self._count_waiting()

    def to_table(self) -> pa.Table:
        self._count_waiting()
        names = "group", "column_index", "n", "low", "high"
        rows = ((*key, *buckets) for key, buckets in self._buckets.items())
        types = (
            pa.int64(),
            pa.int32(),
            pa.list_(pa.int64()),
            pa.list_(pa.float64()),
            pa.list_(pa.float64()),
        )
        schema = pa.schema(zip(names, types, strict=True))
        return pa.Table.from_pylist(
            [dict(zip(names, row, strict=True)) for row in rows], schema
        )

    def _count_waiting(self) -> None:
        for group, arrays in self._waiting.items():
            for column, column_chunks in enumerate(zip(*arrays, strict=True)):
                values = np.concatenate(column_chunks)
                values = np.sort(values[~np.isnan(values)])
                if not len(values):
                    continue
                buckets = _merge_buckets(np.ones(len(values), np.int64), values, values)
                if existing := self._buckets.get((group, column)):
                    n, low, high = map(
                        np.concatenate, zip(existing, buckets, strict=True)
                    )
                    order = np.argsort(low, kind="stable")
                    buckets = _merge_buckets(n[order], low[order], high[order])
                self._buckets[group, column] = buckets
        self._waiting, self._n_waiting = {}, 0


def explode_buckets(counts_df: DataFrame) -> DataFrame:
    """Explode the output of :class:`BucketCounts` into one row per bucket."""
    return counts_df.select(
        "group", "column_index", F.inline(F.arrays_zip("n", "low", "high"))
    )


def count_buckets(scan: Scan, columns: Sequence[str]) -> DataFrame:
    """Compute per-partition bucket counts, in the format returned by :func:`explode_buckets`."""

    def count_partition(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        counts = BucketCounts()
        for chunk in chunks:
            for group, cells in chunk.by_group():
                counts.add(group, cells)
        yield from counts.to_table().to_batches()

    return explode_buckets(
        scan(columns, count_partition, f"group bigint, {BUCKET_SCHEMA}")
    )


def count_values(scan: Scan, columns: Sequence[str], ranges_df: DataFrame) -> DataFrame:
    """Compute partial counts ``n`` of each ``value`` in a small set of ranges, by ``group`` and ``column_index``."""
    ranges_by_column: dict[int, list[tuple[float, float]]] = {}
    for index, low, high in sorted(set(ranges_df.collect())):
        ranges_by_column.setdefault(index, []).append((low, high))
    lows = [
        np.array([low for low, _ in ranges]) for ranges in ranges_by_column.values()
    ]
    # Ranges may overlap, so use the running maximum of their upper bounds.
    highs = [
        np.maximum.accumulate([high for _, high in ranges])
        for ranges in ranges_by_column.values()
    ]
    indexes = list(ranges_by_column)
    buffer_limit = _BUFFERED_VALUES

    def flush(buffer: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
        while buffer:
            index, parts = buffer.popitem()
            groups, values = map(np.concatenate, zip(*parts, strict=True))
            for group in np.unique(groups):
                distinct, n = np.unique(values[groups == group], return_counts=True)
                key = {
                    "group": np.full(len(n), group),
                    "column_index": np.full(len(n), index, np.int32),
                }
                yield pa.record_batch(key | {"value": distinct, "n": n})

    def count(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = {}, 0
        for groups, cells, _ in chunks:
            for index, values, low, high in zip(
                indexes, cells, lows, highs, strict=True
            ):
                rows = np.flatnonzero((values >= low[0]) & (values <= high[-1]))
                rows = rows[
                    values[rows] <= high[low.searchsorted(values[rows], "right") - 1]
                ]
                buffer.setdefault(index, []).append((groups[rows], values[rows]))
                n_buffered += len(rows) + 1
            if n_buffered >= buffer_limit:
                yield from flush(buffer)
                n_buffered = 0
        yield from flush(buffer)

    return scan(
        [columns[index] for index in indexes],
        count,
        "group bigint, column_index int, value double, n bigint",
    )


def _merge_buckets(
    n: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries that fall into the same bucket. The entries must be sorted by ``low``."""
    value = np.clip(low, -MAX_BUCKET_VALUE, MAX_BUCKET_VALUE)
    scaled = value * COARSE_FACTOR
    bucket = scaled - (scaled - value)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    return np.add.reduceat(n, starts), low[starts], np.maximum.reduceat(high, starts)
