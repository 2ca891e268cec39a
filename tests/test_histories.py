"""Tests for history features derived from packed series at read time."""

from panelcast.columns import KEY, LAG_COLUMNS, LAGS, ROLLING_COLUMNS, SERIES
from panelcast.models.matrices import stored_features
from panelcast.operators.histories import AMOUNTS, N_EARLIER, with_history_features
from panelcast.operators.series import lag_fields, rolling_fields
from panelcast.sources.tables import SCHEMAS, read_inputs, create_local_dataframe
from tests.support import assert_same_rows, friday
from tests.test_scaling import get_query_plan


def test_stored_features_persist_one_row_per_series_without_history_columns(
    spark, awkward_dir
):
    features_df, _ = stored_features(read_inputs(spark, awkward_dir))
    stored_df = spark.read.parquet(*features_df.inputFiles())
    assert stored_df.count() == features_df.select(SERIES).distinct().count()
    assert not set(stored_df.columns) & {*LAG_COLUMNS, *ROLLING_COLUMNS}


def test_packed_series_features_match_window_functions(spark, awkward_dir):
    amounts = {
        1: [0.1] * 60,
        2: [1e6 + week % 5 for week in range(60)],
        3: [None if week % 17 < 13 else week**2 / 7 for week in range(60)],
        4: [None],
    }
    rows = [
        (1, dept, friday(week), amount, False)
        for dept in amounts
        for week, amount in enumerate(amounts[dept])
    ]
    sales_df = create_local_dataframe(spark, rows, SCHEMAS["dept_sales"])
    features_df, _ = stored_features(
        read_inputs(spark, awkward_dir)._replace(sales=sales_df.union(sales_df))
    )
    fields = lag_fields() | rolling_fields()
    expected = sales_df.withColumns(fields).select(*KEY, *fields).toArrow()
    assert_same_rows(features_df.select(*KEY, *fields), expected, near_zero=0)


def test_lag_lookup_does_not_slice_sales_array(spark):
    df = spark.range(60).selectExpr(
        f"sequence(id * 0, 59) AS {AMOUNTS}", f"int(id) AS {N_EARLIER}"
    )
    lags_df = with_history_features(df).select(LAG_COLUMNS)
    assert "slice(" not in get_query_plan(lags_df)
    assert lags_df.collect() == [
        tuple(index - lag if index >= lag else None for lag in LAGS)
        for index in range(60)
    ]
