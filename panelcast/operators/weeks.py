"""Aggregate the weekly rows of a series or store into a single row of arrays.

Weekly loads spread each series across all files, so map-side aggregation has little to combine, and
``collect_set`` would sort and spill every row for no benefit. Instead, keys are hashed into buckets of bounded size
(the ``lot`` column), and each task shuffles a bucket's rows as a compressed Arrow payload (the ``parcel`` column).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.columns import DATE, KEY, SERIES, STORE_WEEK
from panelcast.operators.ordering import MAX_RANGES

# Approximate number of rows a task holds in memory, before and after the shuffle.
_BUFFERED_ROWS = 500_000
_LOT_ROWS = 500_000
# Minimum target size when buckets are shrunk to use all cores.
_MIN_LOT_ROWS = 20_000
# Range bounds are computed from a sample of keys. Sampling only affects how balanced the ranges are.
_SAMPLES_PER_PARTITION = 200
_MAX_SAMPLE_SIZE = 1_000_000


def pack_weeks(
    df: DataFrame, key: Sequence[str], values: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Return one row per key, with an ascending array of distinct dates and an array for each value column.

    For each key and date, keep the row with the smallest ``values``, nulls first. Rows are also deduplicated before
    the shuffle. Triggers a count unless ``n_rows`` provides an estimated row count.
    """
    key, array_cols = list(key), [DATE, *values]
    n_rows = df.count() if n_rows is None else n_rows
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        1, math.ceil(n_rows / _LOT_ROWS), min(8 * cores, n_rows // _MIN_LOT_ROWS)
    )
    buffer_size = _BUFFERED_ROWS

    def serialize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches, buffer_size):
            deduped = _sort_and_deduplicate(table, ["lot", *key, DATE])
            bounds, data = find_key_boundaries(deduped, ["lot"]), deduped.drop_columns(
                ["lot"]
            )
            payloads = [
                _serialize_rows(data[start:end]) for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {"lot": deduped["lot"].take(bounds[:-1]), "parcel": payloads}
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        deduped = _sort_and_deduplicate(
            pa.concat_tables(map(_deserialize_rows, bucket["parcel"])), [*key, DATE]
        )
        bounds = find_key_boundaries(deduped, key)
        arrays = {
            name: pa.ListArray.from_arrays(bounds, deduped[name]) for name in array_cols
        }
        return pa.table(
            {name: deduped[name].take(bounds[:-1]) for name in key} | arrays
        )

    types = dict(df.dtypes)
    schema = [
        *(f"{name} {types[name]}" for name in key),
        *(f"{name} array<{types[name]}>" for name in array_cols),
    ]
    return (
        df.select(F.pmod(F.xxhash64(*key), n_buckets).alias("lot"), *key, *array_cols)
        .mapInArrow(serialize_buckets, "lot bigint, parcel binary")
        .groupBy("lot")
        .applyInArrow(aggregate_bucket, ", ".join(schema))
    )


def deduplicate_weeks(
    df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per key and date. Rows are clustered by key, so they also compress well when written."""
    return pack_weeks(df, key, values).select(
        *key, F.inline(F.arrays_zip(DATE, *values))
    )


class SeriesPartitions:
    """Sales range-partitioned by series and co-located with their covariates and store rows in a single shuffle.

    When a large store spans several ranges, its covariates and store rows are replicated to each. With ``reuse``,
    the shuffle runs eagerly, and all later jobs reuse the shuffle files.
    """

    def __init__(
        self,
        sales: DataFrame,
        covariates: DataFrame,
        stores: DataFrame,
        reuse: bool = False,
    ):
        dfs = (sales, covariates, stores)
        keys = (KEY, STORE_WEEK, None)
        starts = _compute_range_bounds(dfs)
        serialized_dfs = (
            df.mapInArrow(
                partial(_partition_by_range, starts, key, _BUFFERED_ROWS),
                "lot bigint, parcel binary",
            )
            for df, key in zip(dfs, keys, strict=True)
        )
        payloads = reduce(
            DataFrame.union,
            (df.withColumn("table", F.lit(i)) for i, df in enumerate(serialized_dfs)),
        )
        n_partitions = min(len(starts) + 1, MAX_RANGES)
        partition_id = F.expr(f"int(lot * {n_partitions} DIV {len(starts) + 1})")
        payloads = payloads.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("lot")
        self._parcels = (
            sales.sparkSession.createDataFrame(payloads.rdd, payloads.schema)
            if reuse
            else payloads
        )
        self._layouts = [
            (to_arrow_schema(df.schema), key) for df, key in zip(dfs, keys, strict=True)
        ]

    def map(
        self, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the sorted sales, covariates and stores of each range, in range order.

        Sales and covariates are deduplicated by key and date, as in :func:`pack_weeks`.
        """
        table_specs = self._layouts

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                record
                for batch in batches
                for record in zip(*batch.columns, strict=True)
            )
            for _, range_records in groupby(records, itemgetter(0)):
                chunks_by_table = [
                    [arrow_schema.empty_table()] for arrow_schema, _ in table_specs
                ]
                for _, payload, table_index in range_records:
                    chunks_by_table[table_index.as_py()].append(
                        _deserialize_rows(payload)
                    )
                tables = (
                    pa.concat_tables(chunks, promote_options="permissive")
                    for chunks in chunks_by_table
                )
                yield from func(
                    *(
                        _sort_and_deduplicate(table, key)
                        for table, (_, key) in zip(tables, table_specs, strict=True)
                    )
                )

        return self._parcels.mapInArrow(process_partition, schema)


def _compute_range_bounds(dfs: Sequence[DataFrame]) -> np.ndarray:
    """Return the starting series key of every range but the first, chosen to roughly balance row counts."""
    keys_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    ).select(SERIES)
    n_rows = keys_df.count()
    cores = keys_df.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        cores * math.ceil(n_rows / (cores * _LOT_ROWS)), n_rows // _MIN_LOT_ROWS
    )
    # Honor the configured shuffle partition count when AQE partition coalescing is disabled.
    if (
        keys_df.sparkSession.conf.get(
            "spark.sql.adaptive.coalescePartitions.enabled"
        ).lower()
        == "false"
    ):
        n_ranges = max(
            n_ranges,
            min(
                int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                n_rows,
            ),
        )
    if n_ranges < 2:
        return _to_sort_keys(to_arrow_schema(keys_df.schema).empty_table(), SERIES)
    fraction = min(n_ranges * _SAMPLES_PER_PARTITION, _MAX_SAMPLE_SIZE, n_rows) / n_rows
    sample = np.sort(_to_sort_keys(keys_df.sample(fraction, seed=0).toArrow(), SERIES))
    return np.unique(sample[np.arange(1, n_ranges) * len(sample) // n_ranges])


def _to_sort_keys(data: pa.Table | pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Convert integer key columns to a NumPy record array that sorts nulls first."""
    fields = {}
    for name in key:
        fields |= {f"has_{name}": np.asarray(data[name].is_valid(), bool)}
        fields |= {name: np.asarray(data[name].fill_null(0), np.int64)}
    return np.rec.fromarrays(fields.values(), names=list(fields))


def _partition_by_range(
    starts: np.ndarray,
    key: Sequence[str] | None,
    buffered: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize rows by range. Tables without a department column are replicated to every range their store spans."""
    for table in _buffer_batches(batches, buffered):
        batch, range_cols = _sort_and_deduplicate(table, key), [
            name for name in SERIES if name in table.column_names
        ]
        sort_keys = _to_sort_keys(batch, range_cols)
        bounds = starts[list(sort_keys.dtype.names)].astype(sort_keys.dtype)
        offsets = np.append(0, sort_keys.searchsorted(bounds))
        ends = np.append(
            sort_keys.searchsorted(bounds, "left" if range_cols == SERIES else "right"),
            len(batch),
        )
        range_ids = np.flatnonzero(offsets < ends)
        yield pa.record_batch(
            {
                "lot": range_ids,
                "parcel": [
                    _serialize_rows(batch[offsets[i] : ends[i]]) for i in range_ids
                ],
            }
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _sort_and_deduplicate(table: pa.Table, key: Sequence[str] | None) -> pa.RecordBatch:
    """Sort by all columns and, if a key is given, keep the first row per key. Key columns must come first."""
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
    batch = batch.sort_by(
        [(name, "ascending") for name in batch.column_names], null_placement="at_start"
    )
    return batch.take(find_key_boundaries(batch, key)[:-1]) if key else batch


def find_key_boundaries(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, plus the final end offset. Nulls compare as equal."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for name in key:
        previous = batch[name][:-1]
        current = batch[name][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_boundary[1:-1] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_boundary).astype(np.int32)


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(parcel: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        parcel.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
