"""Compute model inputs directly from packed series.

Exploding a series into forty-column rows just to pass them to NumPy costs several times more than the fit itself.
Instead, each task receives the series' few arrays and computes the inputs from them. The values are bit-identical to
those of :func:`panelcast.operators.features.unfilled_features`.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    COVARIATES,
    DATE,
    LAGS,
    MARKDOWNS,
    ROLLING_WINDOWS,
    SALES,
    SERIES,
    STORE_TYPES,
    lag_name,
    rolling_column_names,
)
from panelcast.functions.calendar import calendar_fields, holiday_flags
from panelcast.functions.promotions import MARKDOWN_SUMMARY
from panelcast.models.cells import Chunk, ChunkProcessor
from panelcast.operators.encoding import store_type_flags
from panelcast.operators.folds import Folds
from panelcast.operators.histories import decode_doubles, with_arrays
from panelcast.session import reuse_freed_memory

# Series per chunk, sized so that their inputs fit in the CPU cache.
_CHUNK_SERIES = 128


@dataclass(frozen=True)
class PackedRows:
    """The labelled rows of the packed series in ``stored``, with nulls imputed per column from ``fill``."""

    stored: DataFrame
    fill: Mapping[str, float] = field(default_factory=dict)

    @property
    def series(self) -> DataFrame:
        return with_arrays(self.stored)

    @cached_property
    def calendar(self) -> pa.Table:
        """Lookup table of date-only features. Its size is bounded by the number of dates, not by the input size."""
        dates_df = self.stored.select(
            F.inline(F.arrays_zip(DATE, "holiday"))
        ).distinct()
        fields = calendar_fields(F.col(DATE)) | holiday_flags(F.col("holiday"))
        return dates_df.withColumns(fields).drop("holiday").toArrow()

    def scan(
        self,
        folds: Folds,
        training: int,
        scored: Sequence[int],
        columns: Sequence[str],
        process_chunks: ChunkProcessor,
        schema: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``process_chunks`` to the rows selected by :meth:`Folds.pick`.

        ``keep`` may only name key and sales columns.
        """
        calendar = self.calendar
        fill_values = dict(self.fill)

        def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
            reuse_freed_memory()
            for batch in batches:
                for start in range(0, len(batch), _CHUNK_SERIES):
                    series = batch[start : start + _CHUNK_SERIES]
                    series_indices = np.repeat(
                        np.arange(len(series)), series[DATE].value_lengths()
                    )
                    exploded = {
                        name: series[name].take(series_indices) for name in SERIES
                    }
                    exploded = pa.record_batch(
                        exploded
                        | {name: series[name].flatten() for name in (DATE, SALES)}
                    )
                    blocks, is_selected = folds.pick(exploded, training, scored)
                    if len(
                        row_indices := np.flatnonzero(
                            is_selected & np.asarray(exploded[SALES].is_valid())
                        )
                    ):
                        inputs = _compute_input_columns(
                            series, calendar, row_indices, series_indices[row_indices]
                        )
                        for name, value in fill_values.items():
                            inputs[name] = np.where(
                                np.isnan(inputs[name]), value, inputs[name]
                            )
                        features = np.array([inputs[name] for name in columns], float)
                        yield Chunk(
                            blocks[row_indices],
                            features,
                            [exploded[name].take(row_indices) for name in keep],
                        )

        numeric_df = self.stored.withColumns(store_type_flags(STORE_TYPES)).drop(
            "store_type", "holiday"
        )
        return numeric_df.mapInArrow(
            lambda batches: process_chunks(iter_chunks(batches)), schema
        )


def _compute_input_columns(
    series: pa.RecordBatch,
    calendar: pa.Table,
    row_indices: np.ndarray,
    series_indices: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute every input column at ``row_indices`` of the flattened series.

    ``series_indices`` gives the series that each selected row belongs to.
    """
    weekly = {
        name: _flatten_weekly_values(series[name])
        for name in (SALES, "is_holiday", *COVARIATES)
    }
    inputs = {name: values.take(row_indices) for name, values in weekly.items()}
    inputs |= {
        name: _to_float_array(series[name]).take(series_indices)
        for name in series.column_names
        if name not in (DATE, *weekly)
    }
    date_indices = (
        pc.index_in(series[DATE].flatten(), calendar[DATE].combine_chunks())
        .to_numpy()
        .astype(np.intp)
        .take(row_indices)
    )
    inputs |= {
        name: _to_float_array(calendar[name]).take(date_indices)
        for name in calendar.column_names
        if name != DATE
    }

    offsets = series[DATE].offsets.to_numpy()
    n_preceding = row_indices - (offsets - offsets[0]).take(series_indices)
    sales = np.append(weekly[SALES], np.nan)
    lag_steps = {*LAGS, *range(1, max(ROLLING_WINDOWS) + 1)}
    lags = {
        step: sales.take(np.where(n_preceding < step, -1, row_indices - step))
        for step in lag_steps
    }
    inputs |= {lag_name(step): lags[step] for step in LAGS}
    with np.errstate(all="ignore"):
        for size in ROLLING_WINDOWS:
            inputs.update(
                zip(
                    rolling_column_names(size),
                    _rolling_stats([lags[step] for step in range(size, 0, -1)]),
                    strict=True,
                )
            )
        markdowns = [
            np.where(np.isnan(inputs[name]), 0.0, inputs[name]) for name in MARKDOWNS
        ]
        total = sum(markdowns)
    return inputs | dict(
        zip(
            MARKDOWN_SUMMARY,
            (total, sum(value > 0 for value in markdowns), total > 0),
            strict=True,
        )
    )


def _rolling_stats(lags: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation of ``lags``, which are given and summed oldest first."""
    values = np.array(lags)
    missing = np.isnan(values)
    count = len(lags) - missing.sum(axis=0, dtype=np.int16)
    last_valid = values[0].copy()
    for lag, is_missing in zip(values, missing, strict=True):
        np.copyto(last_valid, lag, where=~is_missing)
    np.copyto(values, 0.0, where=missing)
    mean = reduce(np.add, values) / count
    # Shift by an observed value to avoid catastrophic cancellation and give constant windows exactly zero variance.
    values -= last_valid
    np.copyto(values, 0.0, where=missing)
    sum_squares = (
        reduce(np.add, map(np.square, values))
        - np.square(reduce(np.add, values)) / count
    )
    return mean, np.where(count > 1, np.sqrt(sum_squares / (count - 1)), np.nan)


def _flatten_weekly_values(values: pa.Array) -> np.ndarray:
    """Flatten list or binary-encoded series into a single array of doubles."""
    return (
        _to_float_array(values.flatten())
        if pa.types.is_list(values.type)
        else decode_doubles(values)
    )


def _to_float_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow values to a NumPy array of doubles, mapping null to NaN."""
    return values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
