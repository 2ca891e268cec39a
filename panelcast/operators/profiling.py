"""Exact profiling statistics for tables and model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelcast.columns import SALES
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.reshape import column_name, melt
from panelcast.sources.csv_files import differs
from panelcast.sources.tables import create_local_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position, data type, row count and non-null count."""
    counts = F.expr(f"array({', '.join(f'count(`{name}`)' for name in df.columns)})")
    names, data_types = zip(*df.dtypes, strict=True)
    index = F.col("column_index")
    return (
        df.agg(F.count("*").alias("n_rows"), counts.alias("counts"))
        .select("n_rows", F.posexplode("counts").alias("column_index", "n_present"))
        .select(
            F.lit(list(names))[index].alias("column_name"),
            (index + 1).alias("column_position"),
            F.lit(list(data_types))[index].alias("data_type"),
            "n_rows",
            "n_present",
        )
    )


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return the null count of each column that has nulls, along with the table's row and column counts."""
    return (
        count_non_nulls(df)
        .selectExpr(
            "column_name",
            "n_rows - n_present AS n_missing",
            "n_rows",
            f"{len(df.columns)} AS n_columns",
        )
        .filter("n_missing > 0")
    )


def describe(df: DataFrame) -> DataFrame:
    """Extend :func:`count_non_nulls` with the mean, sample stddev, min, max and exact quartiles of numeric columns."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    basic_stats = aggregate_per_column(
        df,
        numeric_columns,
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = (
        exact_quantiles(df, numeric_columns, list(QUARTILES.values()))
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"max(quantile) FILTER (WHERE share = {prob})").alias(name)
                for name, prob in QUARTILES.items()
            )
        )
    )
    statistics = basic_stats.join(quartiles, "column_name").select(
        "column_name", "mean_value", "std_value", "min_value", *QUARTILES, "max_value"
    )
    return count_non_nulls(df).join(statistics, "column_name", "left")


def count_duplicates_and_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the keys with conflicting values per column, and the table's exact duplicate rows as ``n_copies``."""
    distinct_rows = df.groupBy(df.columns).agg((F.count("*") - 1).alias("n_copies"))
    key_stats = distinct_rows.groupBy(*key).agg(
        F.sum("n_copies").alias("n_copies"),
        F.array(*map(differs, df.columns)).alias("differs"),
    )
    conflict_counts = F.array(
        *(F.count_if(F.col("differs")[index]) for index in range(len(df.columns)))
    )
    return (
        key_stats.agg(
            F.zeroifnull(F.sum("n_copies")).alias("n_copies"),
            conflict_counts.alias("conflicts"),
        )
        .select(
            "n_copies",
            F.posexplode("conflicts").alias("column_index", "n_conflicting_keys"),
        )
        .select(
            column_name(df.columns).alias("column_name"),
            "n_copies",
            "n_conflicting_keys",
        )
    )


def compute_sales_correlations(
    df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each feature's non-null values with sales; null if either is constant."""
    paired_sales = F.when(F.col("value").isNotNull(), F.col(SALES))
    has_variance = (F.min("value") < F.max("value")) & (
        F.min(paired_sales) < F.max(paired_sales)
    )
    pearson = F.try_divide(
        F.covar_pop("value", SALES), F.stddev_pop("value") * F.stddev_pop(paired_sales)
    )
    correlation = F.when(
        has_variance, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    )
    report = aggregate_per_column(
        df,
        feature_columns,
        F.count("value").alias("n_pairs"),
        correlation.alias("correlation"),
        keep=[SALES],
    )
    return report.withColumnRenamed("column_name", "feature").fillna({"n_pairs": 0})


def compute_input_drift(
    df: DataFrame, feature_columns: Sequence[str], is_earlier: Column
) -> DataFrame:
    """Compare each feature's null rate and mean between the earlier and recent periods.

    ``mean_shift`` is in population standard deviations of the earlier values, and null if those are constant.
    """
    period_stats = (
        melt(df.withColumn("is_earlier", is_earlier), feature_columns, ["is_earlier"])
        .groupBy("column_index", "is_earlier")
        .agg(
            F.avg(F.isnull("value").cast("double")).alias("missing"),
            F.avg("value").alias("mean"),
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
                "spread"
            ),
        )
    )

    def get_earlier_stat(name: str) -> Column:
        return F.max(F.when(F.col("is_earlier"), F.col(name)))

    def get_recent_stat(name: str) -> Column:
        return F.max(F.when(~F.col("is_earlier"), F.col(name)))

    report = period_stats.groupBy("column_index").agg(
        get_earlier_stat("missing").alias("earlier_missing"),
        get_recent_stat("missing").alias("recent_missing"),
        get_earlier_stat("mean").alias("earlier_mean"),
        get_recent_stat("mean").alias("recent_mean"),
        F.try_divide(
            get_recent_stat("mean") - get_earlier_stat("mean"),
            get_earlier_stat("spread"),
        ).alias("mean_shift"),
    )
    return _join_column_names(report, feature_columns).withColumnRenamed(
        "column_name", "feature"
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``value`` and apply the aggregates, returning one row per ``column_name``."""
    return _join_column_names(
        melt(df, columns, keep).groupBy("column_index").agg(*aggregates), columns
    )


def _join_column_names(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_index`` with ``column_name``. Every column gets a row, even if the table was empty."""
    names = create_local_dataframe(
        report.sparkSession, enumerate(columns), "column_index int, column_name string"
    )
    return names.join(report, "column_index", "left").drop("column_index")
