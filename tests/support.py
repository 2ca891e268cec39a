"""Test helpers for writing small input tables, querying them with DuckDB, and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import COVARIATES

_ID = pa.int64()
_DAY = pa.date32()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_KEY = {"store": _ID, "dept": _ID, "week_date": _DAY}
_SALE = {**_KEY, "weekly_sales": _NUMBER, "is_holiday": pa.bool_()}
FILE_SCHEMAS = {
    "dept_sales": _SALE,
    "stores": {"store": _ID, "store_type": _TEXT, "store_size": pa.int32()},
    "covariates": {
        "store": _ID,
        "week_date": _DAY,
        **dict.fromkeys(COVARIATES, _NUMBER),
        "is_holiday": pa.bool_(),
    },
    "holiday_weeks": {"week_date": _DAY, "holiday": _TEXT},
    "csv_lines": {
        "line_id": _ID,
        "export_id": _ID,
        "file_name": _TEXT,
        "line_no": _ID,
        "line_text": _TEXT,
    },
    "sales_updates": {"update_id": _ID, **_SALE, "received_at": _TIME},
    "forecasts": {**_KEY, "model_type": _TEXT, "prediction": _NUMBER},
    "model_runs": {
        **dict.fromkeys(("run_id", "job_id", "experiment_id"), _ID),
        "model_type": _TEXT,
        "attempt": pa.int32(),
        "run_status": _TEXT,
        "started_at": _TIME,
        "ended_at": _TIME,
        "params": pa.list_(pa.struct({"param_name": _TEXT, "param_value": _TEXT})),
        "error_text": _TEXT,
    },
    "run_metrics": {
        "run_id": _ID,
        "metric_name": _TEXT,
        "metric_value": _NUMBER,
        "logged_at": _TIME,
    },
}


def friday(week_offset: int) -> date:
    """Return the Friday `week_offset` weeks after 2010-01-01, which is in ISO week 53."""
    return date(2010, 1, 1) + timedelta(weeks=week_offset)


def write_rows(data_dir: Path, table: str, rows: Iterable[Sequence] | pa.Table) -> None:
    """Append the rows to an input table in `data_dir` as a new Parquet part file."""
    schema = pa.schema(FILE_SCHEMAS[table])
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_rows(data_dir: Path | str, table: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table}.parquet")


def run_sql(data_dir: Path | str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`, optionally overriding tables by name."""
    with duckdb.connect() as conn:
        for table in FILE_SCHEMAS:
            if table in overrides:
                conn.register(table, overrides[table])
            elif Path(data_dir, f"{table}.parquet").exists():
                conn.register(table, read_rows(data_dir, table))
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    rel: float = 1e-9,
    near_zero: float = 1e-6,
) -> None:
    """Assert that columns and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        assert actual.column_names == list(expected.columns)
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    sort_fields = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sort_fields, key=lambda field: field.type == _NUMBER)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.type == _NUMBER:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rel,
                atol=near_zero,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, (name, mismatches[:5])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_weekly_partitioned_sales(spark: SparkSession) -> DataFrame:
    """Create 10 weeks of synthetic sales for 100 series, with one partition per week."""
    date_expr = "date_add(DATE '2010-01-01', int(id DIV 100) * 7) AS week_date"
    columns = (
        "id % 10 AS store",
        "id DIV 10 % 10 AS dept",
        date_expr,
        "double(id) AS weekly_sales",
        "id < 100 AS is_holiday",
    )
    return spark.range(0, 1000, numPartitions=10).selectExpr(*columns)


def count_shuffle_records_written(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of records written by its shuffles."""

    def sum_shuffle_records(node) -> int:
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def _get_column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
