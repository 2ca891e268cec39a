"""Tests for cross-validation fold sizes, insufficient data and holdout splits."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.columns import SALES
from panelcast.operators.folds import fold_starts
from panelcast.plans import linear, series
from tests.support import friday, write_rows


@pytest.fixture(scope="module")
def five_weeks(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("five-weeks")
    rows = [(1, 1, friday(week), 1.0, False) for week in range(5)]
    write_rows(folder, "dept_sales", [*rows, *rows, (1, 1, friday(5), None, False)])
    write_rows(folder, "stores", [])
    write_rows(folder, "covariates", [])
    return str(folder)


def test_initial_training_block_includes_remainder():
    assert list(fold_starts(20, 5, "rows")) == [5, 8, 11, 14, 17]


@given(st.integers(1, 12), st.integers(13, 10**15))
def test_folds_have_equal_size_and_end_at_last_row(n_splits, n_rows):
    initial_size, *fold_sizes = np.diff(
        [0, *fold_starts(n_rows, n_splits, "rows"), n_rows]
    )
    assert fold_sizes == [fold_sizes[0]] * n_splits
    assert 0 <= initial_size - fold_sizes[0] <= n_splits


@pytest.mark.parametrize(
    "job, unit",
    [
        (linear.ridge_walk_forward_backtest, "dates"),
        (linear.feature_group_ablation, "dates"),
    ],
)
def test_rejects_insufficient_data(spark, five_weeks, job, unit):
    with pytest.raises(ValueError, match=f"at least 6 {unit}, but there are only 5"):
        job(spark, five_weeks)


def test_week_with_null_sales_can_be_held_out(spark, five_weeks):
    assert series.series_stats_fit_apply(spark, five_weeks).collect() == [
        (1, 1, friday(5), 5, 1.0, 0.0)
    ]
