"""Jobs that build the feature table, the training matrix, or an individual feature group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DATE, ECONOMIC, KEY
from panelcast.functions.calendar import calendar_fields, holiday_flags
from panelcast.functions.promotions import markdown_fields
from panelcast.models.matrices import write_training_matrix
from panelcast.operators.context import (
    join_covariates,
    join_holidays,
    join_stores,
    merge_context,
)
from panelcast.operators.encoding import (
    decode_store_type,
    learn_store_types,
    store_type_flags,
)
from panelcast.operators.features import (
    economic_medians,
    feature_table,
    fill_missing,
    cast_flags_to_numeric,
    with_stored_sales,
)
from panelcast.operators.forecast import next_week_inputs
from panelcast.sources.folders import resolve_output_folder
from panelcast.sources.sinks import COMPACT_WRITE_OPTIONS, materialize
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_holidays, read_inputs, read_sales, read_table


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_date: bool = True,
    learn_types: bool = False,
) -> DataFrame:
    """Write the 48-column feature table shared by all models, sorted by store, department and week.

    ``keep_date=False`` drops the date column. ``learn_types`` one-hot encodes every store type in the
    data, rather than the fixed types A, B and C.
    """
    features = feature_table(
        read_inputs(spark, data_dir), keep_date=keep_date, learn_types=learn_types
    )
    folder = resolve_output_folder(spark, output_dir, "features")
    return StoredTable(
        spark, f"{folder}/features", options=COMPACT_WRITE_OPTIONS
    ).replace(features)


def build_dateless_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for numeric-only tools: drop the date and encode every store type as 0 or 1."""
    features = cast_flags_to_numeric(
        feature_table(read_inputs(spark, data_dir), keep_date=False, learn_types=True)
    )
    folder = resolve_output_folder(spark, output_dir, "features")
    return StoredTable(
        spark, f"{folder}/features", options=COMPACT_WRITE_OPTIONS
    ).replace(features)


def build_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 41 features and the label for each row with non-null sales, and record the matrix shape."""
    return write_training_matrix(
        read_inputs(spark, data_dir), resolve_output_folder(spark, output_dir, "matrix")
    )


def next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' 41 features for the week after the sales history ends."""
    inputs = with_stored_sales(read_inputs(spark, data_dir))
    return next_week_inputs(inputs, economic_medians(inputs.sales, inputs.covariates))


def merge_sales_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales row with the store type, store size and weekly covariates."""
    stores = read_table(spark, data_dir, "stores")
    covariates = read_table(spark, data_dir, "covariates")
    return merge_context(read_sales(spark, data_dir), stores, covariates)


def calendar_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features, their cyclical encodings and holiday flags for each sales row."""
    feature_cols = {
        **calendar_fields(F.col(DATE)),
        "is_holiday": F.col("is_holiday").cast("int"),
        **holiday_flags(F.col("holiday")),
    }
    sales = join_holidays(read_sales(spark, data_dir), read_holidays(spark, data_dir))
    return sales.withColumns(feature_cols).select(*KEY, *feature_cols)


def markdown_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's five markdowns, their total, their count and an activity flag for each sales row."""
    feature_cols = markdown_fields()
    sales = join_covariates(
        read_sales(spark, data_dir), read_table(spark, data_dir, "covariates")
    )
    return sales.withColumns(feature_cols).select(*KEY, *feature_cols)


def store_type_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales with a boolean column per observed store type, and return those flags as one array."""
    sales = read_sales(spark, data_dir)
    stores = read_table(spark, data_dir, "stores")
    categories = learn_store_types(sales, stores)
    flags = store_type_flags(categories)
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'encoded-sales')}/encoded_sales",
    )
    encoded_df = table.replace(
        join_stores(sales, stores).withColumns(flags).drop("store_type")
    )
    type_flags = F.array(*flags).cast("array<boolean>")
    return encoded_df.select(
        *KEY,
        decode_store_type(categories).alias("type_level"),
        type_flags.alias("type_flags"),
    )


def impute_economic_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing CPI and unemployment for each sales row with their medians, and flag the imputed values."""
    sales = materialize(read_sales(spark, data_dir).select(KEY))
    covariates = read_table(spark, data_dir, "covariates")
    joined_df = join_covariates(sales, covariates, ECONOMIC)
    flagged_df = joined_df.withColumns(
        {f"{name}_missing": F.isnull(name) for name in ECONOMIC}
    )
    return fill_missing(flagged_df, economic_medians(sales, covariates))
