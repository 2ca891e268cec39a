"""Tests for feature calculations and the output of the feature jobs."""

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, MARKDOWNS, SALES
from panelcast.functions.calendar import calendar_fields
from panelcast.functions.promotions import MARKDOWN_SUMMARY, markdown_fields
from panelcast.operators.encoding import learn_store_types, store_type_column
from panelcast.operators.features import MODEL_INPUTS, feature_columns
from panelcast.operators.ordering import get_first_distinct_rows, with_group_row_number
from panelcast.operators.series import expanding_fields, lag_fields, rolling_fields
from panelcast.plans import features, features_sql, inspection, series
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import (
    SCHEMAS,
    read_sales,
    read_table,
    create_local_dataframe,
)
from tests.support import assert_same_rows, friday, read_rows, run_sql, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_parquet_in_filename_order(folder: Path) -> pa.Table:
    files = sorted(folder.rglob("part-*.parquet"), key=lambda file: file.name)
    assert len(files) > 1
    return pa.concat_tables(map(pq.read_table, files))


def test_feature_table_has_48_columns_and_41_model_inputs():
    assert (len(feature_columns()), len(MODEL_INPUTS)) == (48, 41)


def test_new_year_in_iso_week_53_is_encoded_like_week_1(spark):
    row = (
        create_local_dataframe(spark, [(date(2010, 1, 1),)], "day date")
        .withColumns(calendar_fields(F.col("day")))
        .first()
    )
    assert (row.cal_year, row.iso_week, row.day_of_year) == (2010, 53, 1)
    assert row.week_sin == pytest.approx(math.sin(math.tau / 52))


def test_markdown_summary_allows_negative_total(spark):
    markdowns_df = create_local_dataframe(
        spark,
        [(10.0, -30.0, None, 0.0, None)],
        ", ".join(f"{name} double" for name in MARKDOWNS),
    )
    assert markdowns_df.withColumns(markdown_fields()).select(
        MARKDOWN_SUMMARY
    ).first() == (-20.0, 1, 0)


def test_windows_are_row_based_and_exclude_current_row(spark):
    sales_by_week = {0: 2.0, 1: None, 9: 4.0, 10: 9.0, 11: 1.0}
    rows = [
        (1, 1, friday(week), amount, False) for week, amount in sales_by_week.items()
    ]
    fields = lag_fields([1]) | rolling_fields([3])
    history_df = (
        create_local_dataframe(spark, rows, SCHEMAS["dept_sales"])
        .withColumns(fields)
        .orderBy(DATE)
    )
    lags, means, stddevs = zip(*history_df.select(*fields).collect(), strict=True)
    assert lags == (None, 2.0, None, 4.0, 9.0)
    assert means == (None, 2.0, 2.0, 3.0, 6.5)
    assert stddevs == pytest.approx((None, None, None, math.sqrt(2), math.sqrt(12.5)))


def test_history_features_do_not_leak_current_or_future_sales(spark, awkward_dir):
    sales_df = read_sales(spark, awkward_dir)
    fields = lag_fields() | rolling_fields() | expanding_fields()
    modified_df = sales_df.withColumn(
        SALES, F.when(F.col(DATE) >= friday(55), 1e6).otherwise(F.col(SALES))
    )
    before_df, after_df = (
        df.withColumns(fields).where(F.col(DATE) <= friday(55)).drop(SALES)
        for df in (sales_df, modified_df)
    )
    assert_same_rows(after_df, before_df.toArrow())


def test_feature_files_are_sorted_by_key(spark, awkward_dir, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        features.build_feature_table(spark, awkward_dir, str(tmp_path))
    keys = read_parquet_in_filename_order(tmp_path).select(KEY)
    assert keys.equals(keys.sort_by([(name, "ascending") for name in KEY]))


@pytest.mark.parametrize(
    "job",
    [
        features.build_feature_table,
        features.build_dateless_features,
        features.build_training_matrix,
    ],
)
def test_wide_tables_use_zstd_compression(spark, awkward_dir, job):
    file_metadata = [
        pq.read_metadata(path) for path in job(spark, awkward_dir).inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_exported_files_are_sorted_by_row_position(spark, awkward_dir, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        series.export_sorted_panel(spark, awkward_dir, str(tmp_path))
    exported = read_parquet_in_filename_order(tmp_path)
    assert exported["row_position"].to_pylist() == list(range(exported.num_rows))
    assert exported.equals(exported.sort_by([(name, "ascending") for name in KEY]))


def test_dateless_features_one_hot_encode_store_types_with_sales(spark, awkward_dir):
    table = features.build_dateless_features(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, features_sql.FEATURE_TABLE).drop_columns(DATE)
    assert all(
        pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
        for dtype in table.schema.types
    )
    assert_same_rows(
        table.select(expected.column_names).cast(expected.schema), expected
    )

    level_counts = (
        run_sql(awkward_dir, features_sql.STORE_TYPE_FLAGS)["type_level"]
        .to_pandas()
        .value_counts()
    )
    flag_counts = {
        name: sum(table[name].to_pylist())
        for name in table.column_names
        if name.startswith("store_type")
    }
    assert flag_counts == {
        store_type_column(level): count for level, count in level_counts.items()
    }
    assert DATE not in table.column_names and len(flag_counts) == 7


def test_learn_store_types_supports_high_cardinality(spark):
    stores_df = spark.range(12_000).selectExpr(
        "id AS store", "string(id) AS store_type"
    )
    assert len(learn_store_types(stores_df, stores_df)) == 12_000


def test_learn_store_types_raises_when_max_levels_is_exceeded(spark, awkward_dir):
    with pytest.raises(ValueError, match="more than 3 values"):
        learn_store_types(
            read_sales(spark, awkward_dir),
            read_table(spark, awkward_dir, "stores"),
            max_levels=3,
        )


def test_training_matrix_is_saved_with_its_shape(spark, awkward_dir, tmp_path):
    matrix_df = features.build_training_matrix(spark, awkward_dir, str(tmp_path))
    assert StoredTable(spark, f"{tmp_path}/shape").read().collect() == [
        (matrix_df.count(), 41)
    ]


def test_read_table_error_names_missing_column(spark, awkward_dir, tmp_path):
    pq.write_table(
        read_rows(awkward_dir, "covariates").drop_columns("cpi"),
        tmp_path / "covariates.parquet",
    )
    with pytest.raises(ValueError, match="covariates .* lacks the column.* cpi"):
        read_table(spark, str(tmp_path), "covariates")


def test_validation_saves_keys_that_fail_checks(spark, awkward_dir, tmp_path):
    inspection.validate_inputs(spark, awkward_dir, str(tmp_path))
    stores_by_check = (
        StoredTable(spark, f"{tmp_path}/offenders")
        .read()
        .toPandas()
        .groupby("check_name")
        .store.agg(set)
    )
    assert (
        stores_by_check["unknown_store"],
        stores_by_check["store_without_sales"],
    ) == ({7}, {13})


def test_feature_report_saves_first_three_rows(spark, awkward_dir, tmp_path):
    inspection.feature_table_report(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir,
        f"{features_sql.FEATURE_TABLE} ORDER BY store, dept, week_date LIMIT 3",
    )
    assert_same_rows(StoredTable(spark, f"{tmp_path}/first_features").read(), expected)


def test_get_first_distinct_rows_paginates_past_duplicates(spark):
    df = spark.range(100).selectExpr("greatest(id, 60) AS id")
    assert [
        row.id for row in get_first_distinct_rows(df, ["id"], 3, page_rows=10).collect()
    ] == [60, 61, 62]


def test_group_row_number_handles_groups_spanning_partitions(spark):
    df = spark.range(1000).selectExpr("least(id % 10, 2) AS team", "-id AS time")
    with settings(spark, NO_COALESCE_CONF):
        numbered = with_group_row_number(df, ["team"], ["time"], "place").toPandas()
    assert numbered.place.tolist() == numbered.groupby("team").time.rank().tolist()
