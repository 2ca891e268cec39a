"""Packed series: one row per series, with an array per weekly column ordered oldest first.

In this format a sales row takes a few bytes to shuffle or store, whereas its lags and rolling statistics take about
eighty. Recomputing them from the arrays on every scan is cheaper than materializing them once.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    COVARIATES,
    DATE,
    KEY,
    LAGS,
    ROLLING_WINDOWS,
    SALES,
    SERIES,
    lag_name,
    rolling_column_names,
)
from panelcast.operators.weeks import SeriesPartitions, find_key_boundaries
from panelcast.sources.tables import SalesInputs

# Input columns for :func:`with_history_features`: an array of sales, and the number of elements preceding the row.
AMOUNTS = "amounts"
N_EARLIER = "n_earlier"
# Number of series per output batch when packing a cogroup.
_BATCH_SERIES = 256

# Maps (mean, standard deviation) column names to an exclusive cutoff date, or to None to include all sales.
StatsBefore = Mapping[tuple[str, str], date | None]


def cogroup_series_inputs(inputs: SalesInputs, reuse: bool = False) -> SeriesPartitions:
    """Cogroup the sales, covariate and store rows that belong to the same series."""
    return SeriesPartitions(
        inputs.sales.select(*KEY, SALES, "is_holiday"),
        inputs.covariates.select("store", DATE, *COVARIATES),
        inputs.stores.select("store", "store_type", "store_size"),
        reuse,
    )


def pack_series(
    inputs: SalesInputs,
    stats_before: StatsBefore,
    partitions: SeriesPartitions | None = None,
    as_bytes: Sequence[str] = (),
) -> DataFrame:
    """Pack each series into one row: statistics, store type and size, and arrays of dates, sales, covariates and holidays.

    Series are returned in key order. The date range bounds the size of the arrays and the collected holidays. Pass
    ``partitions`` to reuse the result of :func:`cogroup_series_inputs`. Covariates in ``as_bytes`` are encoded as binary
    instead of arrays (see :func:`decode_doubles`), so Spark stores and passes them to tasks without per-element conversion.
    """
    holidays = inputs.holidays.select(DATE, "holiday").distinct().toArrow()
    holidays = holidays.sort_by("holiday", null_placement="at_start")
    dtypes = dict(
        [
            *inputs.holidays.dtypes,
            *inputs.stores.dtypes,
            *inputs.covariates.dtypes,
            *inputs.sales.dtypes,
        ]
    )
    schema = [
        *(f"{name} {dtypes[name]}" for name in SERIES),
        *(f"{name} array<{dtypes[name]}>" for name in (DATE, SALES, "is_holiday")),
        *(f"{name} double" for names in stats_before for name in names),
        *(f"{name} {dtypes[name]}" for name in ("store_type", "store_size")),
        *(
            f"{name} binary" if name in as_bytes else f"{name} array<{dtypes[name]}>"
            for name in COVARIATES
        ),
        f"holiday array<{dtypes['holiday']}>",
    ]
    return (partitions or cogroup_series_inputs(inputs)).map(
        partial(_pack_series_group, stats_before, holidays, as_bytes), ", ".join(schema)
    )


def decode_doubles(packed: pa.Array) -> np.ndarray:
    """Decode binary-encoded series into one flat array of doubles, with nulls represented as NaN."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), "<f8")


def with_arrays(series: DataFrame) -> DataFrame:
    """Decode the binary columns of packed series into arrays. Pruned columns are never decoded."""

    @F.arrow_udf("array<double>")
    def decode_binary(packed: pa.Array) -> pa.Array:
        offsets = np.append(
            0, np.cumsum(pc.binary_length(packed).to_numpy() // 8)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(decode_doubles(packed), from_pandas=True)
        )

    return series.withColumns(
        {
            name: decode_binary(name)
            for name, dtype in series.dtypes
            if dtype == "binary"
        }
    )


def weighted_covariates(
    partitions: SeriesPartitions, columns: Sequence[str]
) -> DataFrame:
    """Return the given covariates per store and week, with the number of matching unpacked rows as ``n_sales``."""

    def compute_weights(
        sales: pa.RecordBatch, covariates: pa.RecordBatch, stores: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        counts = pc.value_counts(
            _lookup_covariate_indices(sales, covariates).drop_null()
        )
        weighted_weeks = pa.table(
            covariates.take(counts.field("values"))
        ).append_column("n_sales", counts.field("counts"))
        # Duplicate store rows produce duplicate series, so apply the same join fan-out to the weights.
        store_keys = pa.table(
            {"store": stores["store"].cast(weighted_weeks["store"].type)}
        )
        yield from weighted_weeks.join(store_keys, "store", use_threads=False).select(
            [*columns, "n_sales"]
        ).to_batches()

    return partitions.map(
        compute_weights,
        ", ".join([*(f"{name} double" for name in columns), "n_sales bigint"]),
    )


def with_series_stats(series: DataFrame, stats_before: StatsBefore) -> DataFrame:
    """Add the mean and sample standard deviation of each packed series' sales, optionally limited by a cutoff date."""
    schema = ", ".join(
        [
            series.schema.toDDL(),
            *(f"{name} double" for names in stats_before for name in names),
        ]
    )
    return series.mapInArrow(
        lambda batches: (_add_batch_stats(batch, stats_before) for batch in batches),
        schema,
    )


def unpack_series(series: DataFrame) -> DataFrame:
    """Explode packed series into one row per week, preserving order, and add lags and rolling statistics."""
    array_cols = [
        name
        for name, dtype in series.dtypes
        if dtype.startswith("array") and name != DATE
    ]
    scalar_cols = [name for name in series.columns if name not in (DATE, *array_cols)]
    exploded = series.select(
        *scalar_cols, *array_cols, F.posexplode(DATE).alias(N_EARLIER, DATE)
    )
    element_exprs = (f"get({name}, {N_EARLIER}) AS {name}" for name in array_cols)
    return with_history_features(
        exploded.selectExpr(
            *scalar_cols, DATE, *element_exprs, f"{SALES} AS {AMOUNTS}", N_EARLIER
        )
    )


def with_history_features(df: DataFrame, newest_first: bool = False) -> DataFrame:
    """Compute lags and rolling statistics from the first ``N_EARLIER`` elements of ``AMOUNTS``, then drop both columns.

    Summation order affects floating-point rounding of the mean. Windows sum oldest first, while scoring sums newest first.
    """
    lag_offsets = sorted({*LAGS, *range(1, max(ROLLING_WINDOWS) + 1)})
    passthrough_cols = [
        f"`{name}`" for name in df.columns if name not in (AMOUNTS, N_EARLIER)
    ]
    lag_exprs = (
        f"get({AMOUNTS}, {N_EARLIER} - {offset}) AS {lag_name(offset)}"
        for offset in lag_offsets
    )
    rolling_exprs = (
        expr
        for window_size in ROLLING_WINDOWS
        for expr in _rolling_stats_sql(window_size, newest_first)
    )
    return df.selectExpr(*passthrough_cols, *lag_exprs).selectExpr(
        *passthrough_cols, *map(lag_name, LAGS), *rolling_exprs
    )


def _rolling_stats_sql(window_size: int, newest_first: bool) -> tuple[str, str]:
    """Build SQL expressions for the mean and sample standard deviation of lags 1 to ``window_size``."""
    lags = [lag_name(offset) for offset in range(window_size, 0, -1)]
    count = f"({' + '.join(f'double({lag} IS NOT NULL)' for lag in lags)})"
    total = " + ".join(
        f"coalesce({lag}, 0D)" for lag in (reversed(lags) if newest_first else lags)
    )
    # Shift by one of the values to avoid catastrophic cancellation and give constant windows exactly zero variance.
    deltas = [
        f"coalesce({lag} - coalesce({', '.join(reversed(lags))}), 0D)"
        for lag in lags[:-1]
    ]
    sum_of_squares = f"{' + '.join(f'pow({delta}, 2)' for delta in deltas)} - pow({' + '.join(deltas)}, 2) / {count}"
    # A lambda makes Spark codegen split the projection into small methods. A single method is too large to JIT-compile.
    one_expr = f"aggregate(array({lags[-1]}), 0D, (n, x) -> n + 1)"
    mean_name, std_name = rolling_column_names(window_size)
    return (
        f"try_divide({total}, {count}) AS {mean_name}",
        f"IF({count} > {one_expr}, sqrt(({sum_of_squares}) / ({count} - 1)), NULL) AS {std_name}",
    )


def _pack_series_group(
    stats_before: StatsBefore,
    holidays: pa.Table,
    as_bytes: Sequence[str],
    sales: pa.RecordBatch,
    covariates: pa.RecordBatch,
    stores: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of packed series for one cogroup."""
    boundaries = find_key_boundaries(sales, SERIES)
    covariate_indices = _lookup_covariate_indices(sales, covariates)
    holiday_dates, holiday_names = (
        column.combine_chunks() for column in holidays.columns
    )
    for batch_start in range(0, len(boundaries) - 1, _BATCH_SERIES):
        offsets = boundaries[batch_start : batch_start + _BATCH_SERIES + 1]
        batch_sales, batch_covariates = sales[
            offsets[0] : offsets[-1]
        ], covariates.take(covariate_indices[offsets[0] : offsets[-1]])
        to_list_array = partial(pa.ListArray.from_arrays, offsets - offsets[0])
        keys = {name: sales[name].take(offsets[:-1]) for name in SERIES}
        series = pa.record_batch(
            keys
            | {
                name: to_list_array(batch_sales[name])
                for name in (DATE, SALES, "is_holiday")
            }
        )
        weekly_values = {name: batch_covariates[name] for name in COVARIATES}
        weekly_values["holiday"] = holiday_names.take(
            pc.index_in(batch_sales[DATE], holiday_dates, skip_nulls=True)
        )

        series_index = pa.table(
            {
                "store": keys["store"].cast(stores["store"].type),
                "number": np.arange(len(series)),
            }
        )
        joined = series_index.join(
            pa.table(stores), "store", use_threads=False
        ).sort_by("number")
        packed = pa.table(_add_batch_stats(series, stats_before)).take(joined["number"])
        for name in ("store_type", "store_size"):
            packed = packed.append_column(name, joined[name])
        for name, values in weekly_values.items():
            column = (
                _encode_as_binary(offsets - offsets[0], values)
                if name in as_bytes
                else to_list_array(values)
            )
            packed = packed.append_column(name, column.take(joined["number"]))
        yield from packed.to_batches()


def _encode_as_binary(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """Encode the doubles between each pair of consecutive offsets as one binary value."""
    buffers = (8 * offsets).astype(np.int32), values.to_numpy(
        zero_copy_only=False
    ).astype("<f8")
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _lookup_covariate_indices(
    sales: pa.RecordBatch, covariates: pa.RecordBatch
) -> pa.Array:
    """Return the index of each sales row's store and date in the deduplicated covariates, or null. Null keys never match."""
    stores = covariates["store"].unique()
    dates = covariates[DATE].unique()

    def encode_join_key(batch: pa.RecordBatch) -> pa.Array:
        store_index = pc.index_in(batch["store"], stores, skip_nulls=True).cast(
            pa.int64()
        )
        return pc.add(
            pc.multiply(store_index, len(dates)),
            pc.index_in(batch[DATE], dates, skip_nulls=True),
        )

    return pc.index_in(
        encode_join_key(sales), encode_join_key(covariates), skip_nulls=True
    )


def _add_batch_stats(
    series: pa.RecordBatch, stats_before: StatsBefore
) -> pa.RecordBatch:
    sales = series[SALES].flatten()
    dates = series[DATE].flatten()
    n_series = len(series)
    flattened = pa.record_batch(
        {"owner": series[SALES].value_parent_indices(), SALES: sales}
    )
    for (mean_name, std_name), cutoff in stats_before.items():
        is_included = (
            sales.is_valid()
            if cutoff is None
            else pc.and_(sales.is_valid(), pc.less(dates, cutoff))
        )
        series_indices, amounts = (
            column.to_numpy() for column in flattened.filter(is_included).columns
        )
        count = np.bincount(series_indices, minlength=n_series)
        with np.errstate(all="ignore"):
            mean = np.bincount(series_indices, amounts, n_series) / count
            std = np.sqrt(
                np.bincount(
                    series_indices, np.square(amounts - mean[series_indices]), n_series
                )
                / (count - 1)
            )
            amount_changed = (np.diff(amounts) != 0) & (np.diff(series_indices) == 0)
        # A constant series must have zero standard deviation, even if its mean has rounding error.
        std[
            np.bincount(series_indices[1:][amount_changed], minlength=n_series) == 0
        ] = 0
        series = series.append_column(mean_name, pa.array(mean, mask=count < 1))
        series = series.append_column(std_name, pa.array(std, mask=count < 2))
    return series
