"""Per-store ridge models, kept as DataFrame rows to scale to any number of stores."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import PREDICTION, SALES
from panelcast.models.cells import to_feature_array
from panelcast.models.folded import DEFAULT_FILL
from panelcast.models.moments import Moments, merge_serialized_moments, partial_moments
from panelcast.models.ridge import ALPHA
from panelcast.operators.features import MODEL_INPUTS
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.reshape import as_array
from panelcast.sources.sinks import materialize

_MODEL_SCHEMA = (
    "store bigint, n_train bigint, intercept double, "
    "fill_values array<double>, centers array<double>, weights array<double>"
)


def fit_store_models(
    train_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    alpha: float = ALPHA,
    one_task_rows: int = 50_000,
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Fit one model per store, each with its own medians and scaling, and return them as a materialized table.

    A store with up to ``one_task_rows`` rows is fitted in a single task. The rows of a larger store stay
    distributed; only their medians and moments are combined. ``weights`` apply to centered inputs.

    ``train_df`` may use a format that is cheaper to shuffle, provided ``unpack`` converts it to rows in the same order.
    """
    columns = [*inputs, SALES]
    large_stores_df = materialize(
        unpack(train_df).groupBy("store").count().filter(F.col("count") > one_task_rows)
    )
    has_large_stores = not large_stores_df.isEmpty()
    small_store_rows_df = (
        train_df.join(large_stores_df, "store", "left_anti")
        if has_large_stores
        else train_df
    )
    # Repartition on a key derived from the store so that the join on store can still split skewed partitions.
    partitioned_df = small_store_rows_df.repartition(
        F.bitwise_not("store")
    ).sortWithinPartitions("store")
    models_df = _fit_small_stores(unpack(partitioned_df), columns, alpha)
    if has_large_stores:
        models_df = models_df.union(
            _fit_large_stores(
                unpack(train_df.join(large_stores_df, "store", "left_semi")),
                columns,
                alpha,
            )
        )
    return materialize(models_df)


def predict_by_store(
    df: DataFrame, models_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Add ``n_train`` and the prediction from each row's store model, or 0 and null if the store has no model."""
    values = ", ".join(f"double(`{name}`)" for name in inputs)
    terms = f"transform(array({values}), (x, i) -> (coalesce(x, fill_values[i]) - centers[i]) * weights[i])"
    return (
        df.join(models_df, "store", "left")
        .withColumn(
            PREDICTION,
            F.expr(f"aggregate({terms}, intercept, (total, term) -> total + term)"),
        )
        .fillna({"n_train": 0})
        .drop("intercept", "fill_values", "centers", "weights")
    )


def _fit_small_stores(df: DataFrame, columns: Sequence[str], alpha: float) -> DataFrame:
    """Fit each store in a single task. A store's rows must be contiguous within one partition."""

    def fit_store(store_rows: pa.Table) -> pa.Table:
        data = to_feature_array(store_rows["cells"].combine_chunks())
        non_null_values = [values[~np.isnan(values)] for values in data]
        medians = [
            np.median(values) if len(values) else DEFAULT_FILL
            for values in non_null_values
        ]
        return _fit_model_row(
            store_rows["store"][0].as_py(), Moments.of(data), medians, alpha
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, store_batches in groupby(
            _split_by_store(batches), lambda batch: batch["store"][0].as_py()
        ):
            yield from fit_store(pa.Table.from_batches(store_batches)).to_batches()

    return df.select("store", as_array(columns)).mapInArrow(
        fit_partition, _MODEL_SCHEMA
    )


def _split_by_store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["store"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _fit_large_stores(df: DataFrame, columns: Sequence[str], alpha: float) -> DataFrame:
    def fit_store(partials: pa.Table, quantiles: pa.Table) -> pa.Table:
        median_by_col = dict(
            zip(
                quantiles["column_name"].to_pylist(),
                quantiles["quantile"].to_pylist(),
                strict=True,
            )
        )
        medians = [median_by_col.get(name, DEFAULT_FILL) for name in columns]
        return _fit_model_row(
            partials["group"][0].as_py(),
            merge_serialized_moments(partials["moments"].to_pylist()),
            medians,
            alpha,
        )

    grouped_moments = partial_moments(df, columns, F.col("store")).groupBy("group")
    grouped_medians = exact_quantiles(df, columns, [0.5], by=["store"]).groupBy("store")
    return grouped_moments.cogroup(grouped_medians).applyInArrow(
        fit_store, _MODEL_SCHEMA
    )


def _fit_model_row(
    store: int, moments: Moments, medians: Sequence[float], alpha: float
) -> pa.Table:
    imputed_moments = moments.refilled(np.array(medians))
    model = {
        "store": store,
        "n_train": imputed_moments.n_rows,
        "intercept": imputed_moments.center[-1],
        "fill_values": imputed_moments.fill[:-1],
        "centers": imputed_moments.center[:-1],
        "weights": imputed_moments.ridge_coefficients(alpha)
        / imputed_moments.scale[:-1],
    }
    return pa.Table.from_pylist([model])
