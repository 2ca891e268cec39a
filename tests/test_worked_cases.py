"""Tests for reports on small tables with hand-calculated expected values."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.columns import DATE
from panelcast.functions.metrics import round_half_even
from panelcast.operators.profiling import (
    compute_input_drift,
    compute_sales_correlations,
)
from panelcast.plans import accuracy, runs, series, updates
from panelcast.sources.tables import create_local_dataframe
from tests.support import friday, write_rows

START_DATE = datetime(2013, 1, 6)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables to one directory.

    Sales and forecast rows use week indexes instead of dates. An optional fifth field in a sales row flags a holiday.
    """

    def write_tables(sales=(), forecasts=(), **extra_tables) -> str:
        write_rows(
            tmp_path,
            "dept_sales",
            [
                (store, dept, friday(week), amount, any(holiday_flag))
                for store, dept, week, amount, *holiday_flag in sales
            ],
        )
        write_rows(
            tmp_path,
            "forecasts",
            [
                (store, dept, friday(week), model, prediction)
                for store, dept, week, model, prediction in forecasts
            ],
        )
        for name, rows in extra_tables.items():
            write_rows(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


def assert_rows(df, *expected: tuple) -> None:
    actual = sorted(map(tuple, df.collect()), key=str)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=str)]


def make_single_series_rows(*amounts: float | None) -> list[tuple]:
    return [(1, 1, week, amount) for week, amount in enumerate(amounts)]


def test_rounds_ties_to_even(spark):
    df = create_local_dataframe(
        spark, [(0.125,), (0.375,), (-0.625,), (0.126,)], "value double"
    )
    assert [
        row[0] for row in df.select(round_half_even(F.col("value"), 2)).collect()
    ] == [0.12, 0.38, -0.62, 0.13]


def test_error_metrics_handle_rounding_tie_and_zero_denominator(spark, tables):
    forecasts = [
        (0, "ridge", 13.0),
        (1, "ridge", -24.0),
        (3, "ridge", 5.0),
        (2, "gbm", 0.03125),
    ]
    data_dir = tables(
        make_single_series_rows(10.0, -20.0, 0.0, None),
        [(1, 1, *forecast) for forecast in forecasts * 2],
    )
    assert_rows(
        accuracy.forecast_metrics(spark, data_dir),
        ("ridge", 2, 3.5355, 3.5, 0.233333),
        ("gbm", 1, 0.0312, 0.0312, None),
    )
    assert_rows(
        accuracy.weekly_metric_summary(spark, data_dir),
        ("ridge", 2, 3.5, 0.5, 3.5, 0.5, 0.25, 0.05),
        ("gbm", 1, 0.0312, 0.0, 0.0312, 0.0, None, None),
    )


def test_weighted_mae_gives_holiday_weeks_weight_five(spark, tables):
    data_dir = tables(
        [(1, 1, 0, 10.0), (1, 1, 1, 10.0, True)],
        [(1, 1, 0, "gbm", 12.0), (1, 1, 1, "gbm", 2.0)],
    )
    assert_rows(accuracy.holiday_weighted_mae(spark, data_dir), ("gbm", 2, 1, 7.0, 5.0))


def test_errors_by_segment_and_aggregation_level(spark, tables):
    data_dir = tables(
        [(1, 1, 0, 10.0), (2, 1, 0, 30.0)],
        [(1, 1, 0, "gbm", 14.0), (2, 1, 0, "gbm", 26.0)],
        stores=[(1, "A", 5)],
        holiday_weeks=[],
    )
    assert_rows(
        accuracy.error_by_segment(spark, data_dir).drop("model_type", "rmse"),
        ("store_type", "A", 1, 4.0, 4.0, 0.4),
        ("store_type", "unknown", 1, -4.0, 4.0, 4 / 30),
        ("holiday", "none", 2, 0.0, 4.0, 0.2),
        ("month", "2010-01", 2, 0.0, 4.0, 0.2),
    )
    errors_by_level = accuracy.rolled_up_forecast_accuracy(spark, data_dir).select(
        "sum_level", "n_cells", "mae"
    )
    assert_rows(errors_by_level, ("store", 2, 4.0), ("dept", 1, 0.0), ("chain", 1, 0.0))


def test_worst_series_breaks_ties_by_store_and_department(spark, tables):
    errors = {(2, 1): 3.0, (1, 10): 3.0, (1, 9): 3.0, (3, 3): 11.0}
    data_dir = tables(
        [(*key, 0, 0.0) for key in errors],
        [(*key, 0, "gbm", error) for key, error in errors.items()],
    )
    worst_series = accuracy.worst_forecast_series(spark, data_dir, count=3).select(
        "error_rank", "store", "dept", "error_share"
    )
    assert_rows(worst_series, (1, 3, 3, 0.55), (2, 1, 9, 0.15), (3, 1, 10, 0.15))


def test_selects_simplest_model_when_tied_on_common_weeks(spark, tables):
    forecasts = [
        (1, 1, 0, "arima", 12.0),
        (1, 1, 0, "gbm", 8.0),
        (1, 1, 0, "ridge", 12.0),
        (1, 1, 1, "ridge", 500.0),
    ]
    best_models = accuracy.best_model_per_series(
        spark, tables(make_single_series_rows(10.0, 10.0), forecasts)
    )
    assert_rows(best_models, (1, 1, "ridge", 3, 1, 2.0, 0.2))


def test_error_bands_are_calibrated_on_earlier_weeks_and_evaluated_on_later_weeks(
    spark, tables
):
    sales = [
        *make_single_series_rows(80.0, 90.0, 100.0, 120.0, 150.0, 110.0),
        (2, 1, 5, 130.0),
    ]
    data_dir = tables(sales, [(*row[:3], "gbm", 100.0) for row in sales])
    assert_rows(
        accuracy.forecast_error_bands(spark, data_dir, coverage=0.5),
        ("gbm", -0.1, 0.2, 2, 0.5),
    )


def test_run_log_reports(spark, tables):
    run_log = {
        1: (10, "gbm", "FINISHED", 0.2),
        2: (10, "ridge", "FINISHED", 0.2),
        3: (10, "ridge", "FINISHED", 0.2),
        4: (10, "gbm", "FAILED", 0.1),
        5: (11, "ridge", "FINISHED", 1000.0),
        6: (11, "gbm", "FINISHED", None),
        7: (12, "ridge", "FINISHED", math.nan),
        8: (12, "gbm", "FINISHED", 998.0),
    }
    params = [("seed", "42"), ("seed", "42"), ("depth", None)]
    model_runs = [
        (
            run_id,
            job_id,
            1,
            model,
            1 + (run_id == 6),
            status,
            START_DATE + timedelta(run_id),
            START_DATE + timedelta(run_id, 10 * run_id),
            params,
            None,
        )
        for run_id, (job_id, model, status, _) in run_log.items()
    ]
    scores = [
        (run_id, "cv_mean_wmae", score, START_DATE)
        for run_id, (*_, score) in run_log.items()
    ]
    data_dir = tables(model_runs=model_runs, run_metrics=scores * 2)
    best_runs = runs.register_best_runs(spark, data_dir).select(
        "job_id", "run_id", "n_candidates", "registered_version"
    )
    assert_rows(best_runs, (10, 2, 3, 1), (11, 6, 2, 2), (12, 8, 2, 3))
    assert_rows(
        runs.compare_run_settings(spark, data_dir),
        ("gbm", "seed", "42", 2, 499.1, 0.2, 1),
        ("ridge", "seed", "42", 3, 1000.4 / 3, 0.2, 2),
    )
    assert_rows(
        runs.run_reliability(spark, data_dir),
        ("gbm", 4, 1, 1, 1, 50.0),
        ("ridge", 4, 0, 0, 0, 42.5),
    )
    failed_run = runs.run_results_table(spark, data_dir).filter("run_id = 4").first()
    assert (failed_run.settings, failed_run.cv_mean_wmae, failed_run.train_rmse) == (
        ["seed=42"],
        0.1,
        None,
    )


def test_holiday_and_promotion_indexes(spark, tables):
    promotion_row = (
        1,
        friday(2),
        None,
        None,
        5.0,
        0.0,
        -1.0,
        2.0,
        None,
        None,
        None,
        None,
    )
    data_dir = tables(
        make_single_series_rows(10.0, 20.0, 45.0, None),
        holiday_weeks=[(friday(2), "christmas")],
        covariates=[promotion_row],
    )
    assert_rows(
        series.holiday_sales_index(spark, data_dir),
        (1, "christmas", 1, 45.0, 15.0, 3.0),
    )
    promotion_index = series.markdown_sales_index(spark, data_dir)
    assert_rows(
        promotion_index, (1, 0, 2, 2, 30.0, 50.0, 0.6), (1, 2, 1, 1, 45.0, 25.0, 1.8)
    )


def test_gaps_are_detected_forward_filled_and_respected_by_calendar_lags(spark, tables):
    data_dir = tables([(1, 1, 0, 5.0), (1, 1, 1, None), (1, 1, 4, 9.0)])
    assert series.series_gaps(spark, data_dir).collect() == [
        (1, 1, friday(1), friday(4), 2)
    ]
    grid = [
        row[3:]
        for row in series.fill_weekly_grid(spark, data_dir).orderBy(DATE).collect()
    ]
    assert grid == [
        (False, 5.0, 5.0),
        (False, None, 5.0),
        (True, None, 5.0),
        (True, None, 5.0),
        (False, 9.0, 9.0),
    ]
    latest_row = (
        series.calendar_week_features(spark, data_dir).orderBy(F.desc(DATE)).first()
    )
    assert (
        latest_row.sales_lag_2w,
        latest_row.sales_lag_4w,
        latest_row.sales_roll_mean_4w,
    ) == (None, 5.0, 5.0)


def test_detects_spike_but_ignores_one_cent_change_in_constant_series(spark, tables):
    data_dir = tables(
        [
            *make_single_series_rows(*[100.0] * 12, 1e6),
            *((2, 1, week, 100.0 + week // 12 / 100) for week in range(13)),
        ]
    )
    assert series.sales_spikes(spark, data_dir).collect() == [
        (1, 1, friday(12), 1e6, 100.0, 999_900.0)
    ]


def test_correlation_and_drift(spark):
    rows = [
        (1.0, 7.0, 1.0, True),
        (3.0, 7.0, 3.0, True),
        (5.0, 7.0, 2.0, False),
        (None, 7.0, 90.0, False),
    ]
    feature_matrix = create_local_dataframe(
        spark, rows, "x double, flat double, weekly_sales double, early boolean"
    )
    assert_rows(
        compute_sales_correlations(feature_matrix, ["x", "flat"]),
        ("x", 3, 0.5),
        ("flat", 4, None),
    )
    drift = compute_input_drift(feature_matrix, ["x", "flat"], F.col("early"))
    assert_rows(
        drift, ("x", 0.0, 0.5, 2.0, 5.0, 3.0), ("flat", 0.0, 0.0, 7.0, 7.0, None)
    )


def test_point_in_time_features_use_only_data_received_before_midnight_cutoff(
    spark, tables
):
    sunday_cutoff = datetime(2010, 1, 17)
    late_row = (
        1,
        1,
        1,
        friday(1),
        20.0,
        False,
        sunday_cutoff - timedelta(microseconds=1),
    )
    correction = (2, 1, 1, friday(2), 33.0, False, sunday_cutoff)
    data_dir = tables(
        [(1, 1, week, 10.0 + 10 * week) for week in (0, 2, 3, 4)],
        sales_updates=[late_row, correction] * 2,
    )
    features = updates.point_in_time_features(spark, data_dir).orderBy(DATE)
    assert features.select(
        "weekly_sales", "n_known", "sales_lag_1w", "sales_lag_2w"
    ).collect() == [
        (10.0, 0, None, None),
        (20.0, 1, 10.0, None),
        (33.0, 1, 10.0, None),
        (40.0, 3, 30.0, 20.0),
        (50.0, 4, 40.0, 33.0),
    ]
    assert features.collect()[3].as_of_date == sunday_cutoff.date()
