"""Read model features into NumPy arrays inside a Spark task.

Features arrive as a single array column built by :func:`panelcast.operators.reshape.as_array`, because
Spark converts that to Arrow three times faster than forty separate columns.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.reshape import as_array


class Chunk(NamedTuple):
    """A batch of rows: their group IDs (``groups``), feature array (``cells``) and passthrough columns (``kept``)."""

    groups: np.ndarray
    cells: np.ndarray
    kept: list[pa.Array]

    def by_group(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each group ID with its feature array. Data is copied only if there are multiple groups."""
        group_ids = np.unique(self.groups).tolist()
        for group in group_ids:
            yield group, (
                self.cells.compress(self.groups == group, axis=1)
                if len(group_ids) > 1
                else self.cells
            )


ChunkProcessor = Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]]


class Scan(Protocol):
    def __call__(
        self,
        columns: Sequence[str],
        func: ChunkProcessor,
        schema: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to the chunks of each partition, with ``columns`` loaded as the feature array."""


def make_scan(df: DataFrame, group: Column | None = None) -> Scan:
    """Create a scan over any DataFrame. By default, all rows belong to group 0."""
    group_id = (F.lit(0) if group is None else group).cast("bigint").alias("group")

    def scan(
        columns: Sequence[str],
        func: ChunkProcessor,
        schema: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        selected_df = df.select(group_id, as_array(columns), *keep)
        return selected_df.mapInArrow(
            lambda batches: func(map(read_chunk, batches)), schema
        )

    return scan


def read_chunk(batch: pa.RecordBatch) -> Chunk:
    """Convert a record batch to a chunk. The first two columns must be the group ID and the features."""
    groups, features, *passthrough = batch.columns
    return Chunk(groups.to_numpy(), to_feature_array(features), passthrough)


def to_feature_array(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a NumPy array of shape (n_features, n_rows), with nulls as NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(arrays), -1).T)


def fill_nan(cells: np.ndarray, fill_values: Sequence[float]) -> np.ndarray:
    """Replace NaN with each feature's fill value."""
    return np.where(np.isnan(cells), np.asarray(fill_values)[:, None], cells)
