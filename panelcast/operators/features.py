"""Build the feature table and derive the training matrix from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    COVARIATES,
    DATE,
    ECONOMIC,
    KEY,
    LAG_COLUMNS,
    MARKDOWNS,
    ROLLING_COLUMNS,
    SALES,
    SALES_COLUMNS,
    SERIES,
    SERIES_STATS,
    STORE_TYPES,
    STORE_WEEK,
)
from panelcast.functions.calendar import (
    CALENDAR_COLUMNS,
    HOLIDAY_COLUMNS,
    calendar_fields,
    holiday_flags,
)
from panelcast.functions.promotions import MARKDOWN_SUMMARY, markdown_fields
from panelcast.operators.context import join_holidays, merge_context
from panelcast.operators.encoding import (
    learn_store_types,
    store_type_column,
    store_type_flags,
)
from panelcast.operators.histories import (
    StatsBefore,
    pack_series,
    cogroup_series_inputs,
    unpack_series,
    weighted_covariates,
)
from panelcast.operators.quantiles import compute_exact_medians
from panelcast.operators.series import labelled
from panelcast.operators.weeks import deduplicate_weeks
from panelcast.sources.sinks import COMPACT_WRITE_OPTIONS, materialize
from panelcast.sources.tables import SalesInputs


def feature_columns(store_types: Sequence[str] = STORE_TYPES) -> list[str]:
    """Return the feature table's column names in order (48 with the three standard store types)."""
    return [
        *SALES_COLUMNS,
        "store_size",
        *COVARIATES,
        *CALENDAR_COLUMNS,
        *HOLIDAY_COLUMNS,
        *MARKDOWN_SUMMARY,
        *map(store_type_column, store_types),
        *SERIES_STATS,
        *LAG_COLUMNS,
        *ROLLING_COLUMNS,
    ]


# The 41 model input columns, including the store and department IDs.
MODEL_INPUTS = [
    name for name in feature_columns() if name not in (DATE, SALES, *MARKDOWNS)
]

FEATURE_GROUPS = {
    "temporal": CALENDAR_COLUMNS,
    "holiday": ["is_holiday", *HOLIDAY_COLUMNS],
    "markdown": MARKDOWN_SUMMARY,
    "store": ["store_size", *map(store_type_column, STORE_TYPES)],
    "department": SERIES_STATS,
    "lag": LAG_COLUMNS,
    "rolling": ROLLING_COLUMNS,
}
# Feature groups plus the raw source columns. Every model input belongs to exactly one group.
INPUT_GROUPS = {
    **FEATURE_GROUPS,
    "covariate": ["temperature", "fuel_price", *ECONOMIC],
    "id": SERIES,
}

# Each packed series holds hundreds of weekly rows. Small row groups limit reader memory, and small files balance tasks.
_SERIES_WRITE_OPTIONS = {
    **COMPACT_WRITE_OPTIONS,
    "parquet.block.row.count.limit": "256",
    "maxRecordsPerFile": "2048",
}


def feature_table(
    inputs: SalesInputs, *, keep_date: bool = True, learn_types: bool = False
) -> DataFrame:
    """Build the feature table with one row per store, department and week, sorted by that key.

    With ``learn_types``, the store type columns are inferred from the data instead of defaulting to A, B and C.
    """
    partitions = cogroup_series_inputs(inputs, reuse=True)
    medians = compute_exact_medians(
        materialize(weighted_covariates(partitions, ECONOMIC), COMPACT_WRITE_OPTIONS),
        ECONOMIC,
        weight="n_sales",
    )
    series = pack_series(inputs, {tuple(SERIES_STATS): None}, partitions)
    store_types = (
        learn_store_types(inputs.sales, inputs.stores) if learn_types else STORE_TYPES
    )
    features = fill_missing(unfilled_features(series, store_types), medians)
    return features if keep_date else features.drop(DATE)


def with_stored_sales(inputs: SalesInputs) -> SalesInputs:
    """Return the inputs with sales deduplicated by key and materialized, so later passes don't repeat the shuffle."""
    if inputs.sales_are_distinct:
        return inputs
    value_cols = [name for name in inputs.sales.columns if name not in KEY]
    return inputs.with_distinct_sales(
        materialize(
            deduplicate_weeks(inputs.sales, SERIES, value_cols), COMPACT_WRITE_OPTIONS
        )
    )


def stored_series(
    inputs: SalesInputs,
    stats_before: StatsBefore | None = None,
    as_bytes: Sequence[str] = (),
) -> DataFrame:
    """Materialize one packed row per series with all its feature inputs; see :mod:`panelcast.operators.histories`.

    ``stats_before`` adds or overrides mean and standard deviation columns, computed over sales before a cutoff date.
    """
    stats_cutoffs = {tuple(SERIES_STATS): None, **(stats_before or {})}
    return materialize(
        pack_series(inputs, stats_cutoffs, as_bytes=as_bytes), _SERIES_WRITE_OPTIONS
    )


def unfilled_features(
    series: DataFrame, store_types: Sequence[str] = STORE_TYPES
) -> DataFrame:
    """Build the feature table from :func:`stored_series` without median imputation, preserving series order.

    Derived columns are computed during the scan, so they are neither shuffled nor sorted.
    """
    passthrough_cols = [
        name for name in series.columns if name not in ("store_type", "holiday")
    ]
    columns = list(dict.fromkeys([*feature_columns(store_types), *passthrough_cols]))
    return add_week_features(unpack_series(series), store_types).selectExpr(columns)


def join_week_context(df: DataFrame, inputs: SalesInputs) -> DataFrame:
    return join_holidays(
        merge_context(df, inputs.stores, inputs.covariates), inputs.holidays
    )


def add_week_features(
    df: DataFrame, store_types: Sequence[str] = STORE_TYPES
) -> DataFrame:
    """Add the features that don't depend on sales history to the output of :func:`join_week_context`."""
    return df.withColumns(
        {
            "is_holiday": F.col("is_holiday").cast("int"),
            **calendar_fields(F.col(DATE)),
            **holiday_flags(F.col("holiday")),
            **markdown_fields(),
            **store_type_flags(store_types),
        }
    )


def economic_medians(sales: DataFrame, covariates: DataFrame) -> dict[str, float]:
    """Compute the exact price index and unemployment medians over already deduplicated sales rows."""
    weights = sales.groupBy(*STORE_WEEK).agg(F.count("*").alias("n_sales"))
    weighted_weeks = covariates.dropDuplicates(STORE_WEEK).join(weights, STORE_WEEK)
    return compute_exact_medians(
        materialize(weighted_weeks.select(*ECONOMIC, "n_sales")),
        ECONOMIC,
        weight="n_sales",
    )


def series_medians(series: DataFrame) -> dict[str, float]:
    """Compute :func:`economic_medians` from the output of :func:`stored_series`."""
    return compute_exact_medians(
        series.select(F.inline(F.arrays_zip(*ECONOMIC))), ECONOMIC
    )


def fill_missing(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Fill nulls in the given columns, preserving their data types."""
    return df.fillna(dict(values)) if values else df


def numeric_features(features: DataFrame) -> DataFrame:
    """Prepare features for a model by dropping the raw markdown columns and casting booleans to 0/1."""
    return cast_flags_to_numeric(features.drop(*MARKDOWNS))


def cast_flags_to_numeric(df: DataFrame) -> DataFrame:
    """Cast every boolean column to a 0/1 integer."""
    return df.withColumns(
        {
            name: F.col(name).cast("int")
            for name, dtype in df.dtypes
            if dtype == "boolean"
        }
    )


def training_matrix(features: DataFrame) -> DataFrame:
    """Return the numeric features of labelled rows. Unlabelled rows are already accounted for in the lags."""
    return labelled(numeric_features(features))
