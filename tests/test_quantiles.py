"""Tests that exact quantiles match NumPy and approximations stay within their error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.columns import (
    COVARIATES,
    DATE,
    ECONOMIC,
    KEY,
    PREDICTION,
    SALES,
    SERIES,
    STORE_WEEK,
)
from panelcast.operators.features import MODEL_INPUTS, economic_medians
from panelcast.operators.quantiles import (
    ExpandingGroups,
    compute_exact_medians,
    exact_quantiles,
    quantile_ranges,
)
from panelcast.operators.sketches import estimate_coverage
from panelcast.plans import accuracy, inspection
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_sales, read_table, create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, read_rows

PROBABILITIES = [0, 0.25, 0.5, 0.9, 1]
COLUMNS = ["spread", "crowded", "mostly_zero", "extreme", "sparse"]


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng, n_rows = np.random.default_rng(5), 3000
    return pd.DataFrame(
        {
            "block": rng.integers(3, size=n_rows),
            "copies": rng.integers(1, 5, n_rows),
            "spread": rng.normal(0, 1000, n_rows),
            "crowded": 1 + rng.integers(10_000, size=n_rows) * 2.0**-52,
            "mostly_zero": np.where(
                rng.random(n_rows) < 0.7, rng.choice([0.0, -0.0], n_rows), 4.5
            ),
            "extreme": rng.choice([-1, 1], n_rows)
            * 10.0 ** rng.uniform(-320, 300, n_rows),
            "sparse": np.where(np.arange(n_rows) < 8, np.arange(n_rows), np.nan),
        }
    )


@pytest.fixture(scope="module")
def table(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values))


def assert_approx_quantile(
    estimate: float, probability: float, values: pd.Series
) -> None:
    assert values.min() - 1e-6 <= estimate <= values.max() + 1e-6
    assert (values < estimate - 1e-6).sum() <= (
        probability + 0.001
    ) * values.count() + 1
    assert (values <= estimate + 1e-6).sum() >= (
        probability - 0.001
    ) * values.count() - 1


def test_median_of_even_count_interpolates_middle_values(spark):
    df = create_local_dataframe(
        spark,
        [(1, None), (2, None), (3, None), (10, None), (None, None)],
        "x int, empty double",
    )
    assert compute_exact_medians(df, ["x", "empty"]) == {"x": 2.5}


@pytest.mark.parametrize("sort_limit", [4, 10_000])
def test_quantiles_of_expanding_groups(table, values, sort_limit):
    actual = exact_quantiles(
        table,
        COLUMNS,
        PROBABILITIES,
        expanding=ExpandingGroups("block", 2),
        sort_limit=sort_limit,
    ).collect()
    assert len(actual) == 3 * len(COLUMNS) * len(PROBABILITIES)
    for row in actual:
        group_values = values.loc[values.block <= row.block, row.column_name]
        assert row.n_values == group_values.count()
        assert row.quantile == pytest.approx(
            group_values.quantile(row.share), rel=1e-15, abs=0
        )


def test_weighted_quantiles_per_group(table, values):
    repeated = values.loc[values.index.repeat(values.copies)]
    actual = exact_quantiles(
        table, ["spread", "mostly_zero"], PROBABILITIES, by=["block"], weight="copies"
    ).collect()
    assert len(actual) == 3 * 2 * len(PROBABILITIES)
    for row in actual:
        group_values = repeated.loc[repeated.block == row.block, row.column_name]
        assert row.quantile == pytest.approx(
            group_values.quantile(row.share), rel=1e-12
        )


def test_economic_medians_match_medians_of_joined_rows(spark, awkward_dir):
    sales_df = read_sales(spark, awkward_dir)
    covariates_df = read_table(spark, awkward_dir, "covariates")
    joined = sales_df.toPandas().merge(
        covariates_df.toPandas().drop_duplicates(), on=STORE_WEEK
    )
    assert economic_medians(sales_df, covariates_df) == pytest.approx(
        joined[ECONOMIC].median().to_dict()
    )


def test_quantile_ranges_are_finer_at_tails_and_separate_rare_values(table, values):
    ranges = (
        quantile_ranges(table, COLUMNS, 20, ExpandingGroups("block", 2))
        .where("block = 2")
        .collect()
    )
    upper_bounds = {row.column_name: row.tops for row in ranges}
    assert upper_bounds["mostly_zero"] == [0, 4.5]
    assert upper_bounds["sparse"] == list(range(8))
    assert len(upper_bounds["crowded"]) == 20
    bin_counts = np.bincount(np.searchsorted(upper_bounds["spread"], values.spread))
    assert (
        len(bin_counts) == 20
        and 10 * max(bin_counts[0], bin_counts[-1]) < bin_counts[10] < len(values) / 10
    )


def test_approx_quartiles(spark, sample_dir):
    report = inspection.approx_numeric_quartiles(spark, sample_dir).collect()
    assert sorted(row.column_name for row in report) == sorted([SALES, *COVARIATES])
    for row in report:
        table_name = "dept_sales" if row.column_name == SALES else "covariates"
        values = read_rows(sample_dir, table_name)[row.column_name].to_pandas()
        assert (row.n_values, row.min_value, row.max_value) == (
            values.count(),
            values.min(),
            values.max(),
        )
        for estimate, probability in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_approx_quantile(estimate, probability, values)


def test_approx_median_imputation_changes_only_missing_values(
    spark, awkward_dir, tmp_path
):
    matrix = brute_force.build_training_matrix(awkward_dir)
    report = inspection.approx_input_medians(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert sorted(row.feature for row in report) == sorted(MODEL_INPUTS)
    for row in report:
        assert (row.n_values, row.n_filled) == (
            matrix[row.feature].count(),
            matrix[row.feature].isna().sum(),
        )
        assert_approx_quantile(row.fill_value, 0.5, matrix[row.feature])
    imputed = matrix.fillna({row.feature: row.fill_value for row in report})
    assert_same_rows(StoredTable(spark, f"{tmp_path}/matrix").read(), imputed)


def test_approx_error_quantiles(spark, awkward_dir):
    forecasts, sales = (
        read_rows(awkward_dir, name).to_pandas() for name in ("forecasts", "dept_sales")
    )
    pairs = forecasts.drop_duplicates().merge(sales.drop_duplicates(), on=KEY).dropna()
    grouped_errors = (
        (pairs[PREDICTION] - pairs[SALES])
        .abs()
        .groupby([pairs.model_type, pairs[DATE]])
    )
    report = accuracy.approx_error_quantiles(spark, awkward_dir).collect()
    assert len(report) == grouped_errors.ngroups
    for row in report:
        week_errors = grouped_errors.get_group((row.model_type, row.week_date))
        assert (row.n_pairs, row.max_error) == (len(week_errors), week_errors.max())
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_approx_quantile(estimate, probability, week_errors)


def test_approx_coverage_is_exact_at_low_cardinality(spark, awkward_dir):
    sales = read_rows(awkward_dir, "dept_sales").to_pandas().dropna()
    sales["month"] = [week_date.replace(day=1) for week_date in sales[DATE]]
    expected = [
        (
            month,
            len(month_sales),
            month_sales.store.nunique(),
            month_sales.groupby(SERIES).ngroups,
            sales[sales.month <= month].groupby(SERIES).ngroups,
        )
        for month, month_sales in sales.groupby("month")
    ]
    assert (
        sorted(inspection.approx_panel_coverage(spark, awkward_dir).collect())
        == expected
    )


def test_approx_coverage_is_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(300_000).selectExpr(
        "id DIV 3 AS store",
        "id % 3 AS dept",
        f"make_date(2010, 1 + id % 2, 1) AS {DATE}",
        f"1D AS {SALES}",
    )
    _, second_month = sorted(estimate_coverage(sales_df).collect())
    assert second_month[1:] == pytest.approx(
        (150_000, 100_000, 150_000, 300_000), rel=0.05
    )
