"""Schemas and batch and streaming readers for the typed input tables."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import COVARIATES, DATE, KEY, SALES, SERIES
from panelcast.functions.calendar import default_holiday_weeks
from panelcast.session import run_in_parallel
from panelcast.sources.folders import find_last_match, find_latest_edition

SCHEMAS = {
    "dept_sales": "store bigint, dept bigint, week_date date, weekly_sales double, is_holiday boolean",
    "stores": "store bigint, store_type string, store_size int",
    "covariates": ", ".join(
        [
            "store bigint",
            "week_date date",
            *(f"{name} double" for name in COVARIATES),
            "is_holiday boolean",
        ]
    ),
    "holiday_weeks": "week_date date, holiday string",
    "csv_lines": "line_id bigint, export_id bigint, file_name string, line_no bigint, line_text string",
    "sales_updates": (
        "update_id bigint, store bigint, dept bigint, week_date date, weekly_sales double, "
        "is_holiday boolean, received_at timestamp_ntz"
    ),
    "forecasts": "store bigint, dept bigint, week_date date, model_type string, prediction double",
    "model_runs": (
        "run_id bigint, job_id bigint, experiment_id bigint, model_type string, attempt int, "
        "run_status string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "params array<struct<param_name: string, param_value: string>>, error_text string"
    ),
    "run_metrics": "run_id bigint, metric_name string, metric_value double, logged_at timestamp_ntz",
}


class SalesInputs(NamedTuple):
    """The four input tables for feature engineering. Sales and covariates may contain exact duplicates."""

    sales: DataFrame
    stores: DataFrame
    covariates: DataFrame
    holidays: DataFrame
    sales_are_distinct: bool = False

    def distinct_sales(self) -> DataFrame:
        return self.sales if self.sales_are_distinct else self.sales.dropDuplicates(KEY)

    def with_distinct_sales(self, sales: DataFrame) -> "SalesInputs":
        """Return a copy that uses ``sales``, which must already have one row per key."""
        return self._replace(sales=sales, sales_are_distinct=True)

    def digests(self) -> list[str]:
        """Compute a checksum for each table, independent of row order and file layout."""
        # Hash the JSON form: xxhash64 skips nulls, so hashing the columns directly would lose which one was null.
        checksum = "concat_ws(':', count(*), sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0))))"
        actions = [
            df.selectExpr(checksum).first
            for df in (self.sales, self.stores, self.covariates, self.holidays)
        ]
        return [row[0] for row in run_in_parallel(self.sales.sparkSession, actions)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, keeping duplicates and converting NaN to null."""
    path = _table_path(spark, data_dir, name)
    return nan_to_null(
        spark.read.schema(_validate_schema(spark, path, name)).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(
        _validate_schema(spark, f"{data_dir}/{name}.parquet", name)
    )
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    return nan_to_null(stream_df)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history, deduplicated by store, department and week."""
    return read_table(spark, data_dir, "dept_sales").dropDuplicates(KEY)


def read_series(
    spark: SparkSession, data_dir: str, values: Sequence[str] = (SALES,)
) -> DataFrame:
    """Read the key and ``values`` columns of :func:`read_sales`, partitioned by series.

    Windows over a series need no further shuffle. Map-side aggregation removes duplicates before the only shuffle.
    """
    weeks = F.collect_set(F.struct(DATE, *values)).alias("weeks")
    return (
        read_table(spark, data_dir, "dept_sales")
        .groupBy(*SERIES)
        .agg(weeks)
        .select(*SERIES, F.inline("weeks"))
    )


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday calendar from ``data_dir``, falling back to the built-in calendar."""
    if has_table(spark, data_dir, "holiday_weeks"):
        return read_table(spark, data_dir, "holiday_weeks")
    return create_local_dataframe(
        spark, default_holiday_weeks(), SCHEMAS["holiday_weeks"]
    )


def read_inputs(spark: SparkSession, data_dir: str) -> SalesInputs:
    readers = [
        partial(read_table, spark, data_dir, name)
        for name in ("dept_sales", "stores", "covariates")
    ]
    return SalesInputs(
        *run_in_parallel(spark, [*readers, partial(read_holidays, spark, data_dir)])
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return find_last_match(spark, _table_path(spark, data_dir, name)) is not None


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark aggregates skip nulls but treat NaN as a number."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. Spark knows its size and can scan it without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path in the latest completed import, falling back to ``data_dir`` itself."""
    edition = find_latest_edition(spark, data_dir)
    return (
        edition and find_last_match(spark, f"{edition}/{name}.parquet")
    ) or f"{data_dir}/{name}.parquet"


def _validate_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """Return the declared schema after checking for missing columns, which Spark would silently read as null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    missing_columns = [
        column for column in schema.names if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"Table {name} at {path} lacks the column(s) {', '.join(missing_columns)}."
        )
    return schema
