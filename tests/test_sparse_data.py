"""Tests that jobs handle empty tables and nullable columns that are entirely null."""

import pyarrow as pa
import pytest

from panelcast.columns import COVARIATES, PREDICTION, SALES
from panelcast.plans import inspection, linear
from tests.support import FILE_SCHEMAS, friday, read_rows, write_rows

NULLABLE_COLUMNS = {
    SALES,
    PREDICTION,
    *COVARIATES,
    "store_type",
    "store_size",
    "params",
    "metric_value",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table_name in FILE_SCHEMAS:
        write_rows(folder, table_name, [])
    return str(folder)


@pytest.fixture(scope="module")
def null_dir(awkward_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("nulls")
    for table_name in FILE_SCHEMAS:
        sample = read_rows(awkward_dir, table_name)[:40]
        columns = [
            [None] * len(sample) if name in NULLABLE_COLUMNS else sample[name]
            for name in sample.column_names
        ]
        write_rows(folder, table_name, pa.table(columns, schema=sample.schema))
    return str(folder)


def test_approx_quantiles_handle_all_null_columns(spark, null_dir):
    quartiles = inspection.approx_numeric_quartiles(spark, null_dir).collect()
    assert [row[1:] for row in quartiles] == [(0, None, None, None, None, None)] * 10
    assert [
        row[1:] for row in inspection.approx_input_medians(spark, null_dir).collect()
    ] == [(0, 0, 0.0)] * 41


def test_fit_raises_without_labels(spark, null_dir):
    with pytest.raises(ValueError, match="no rows to learn from"):
        linear.ridge_coefficients(spark, null_dir)


def test_single_training_row_produces_constant_forecast(spark, tmp_path):
    write_rows(tmp_path, "dept_sales", [(1, 1, friday(0), 12.5, False)])
    write_rows(tmp_path, "stores", [])
    write_rows(tmp_path, "covariates", [])
    assert [
        row.prediction
        for row in linear.recursive_forecast(spark, str(tmp_path), weeks=3).collect()
    ] == [12.5] * 3
    assert linear.ridge_per_store(spark, str(tmp_path)).isEmpty()
