"""Tests for collecting the most recent sales of each series to seed forecasts."""

from panelcast.functions.recent_sales import RECENT_SALES
from panelcast.operators.series import collect_series_tails, summarize_series
from tests.support import (
    assert_same_rows,
    count_shuffle_records_written,
    make_weekly_partitioned_sales,
)


def test_collects_series_tails_without_shuffling_individual_rows(spark):
    sales_df = make_weekly_partitioned_sales(spark)
    tails_df = collect_series_tails(sales_df, length=3)
    assert count_shuffle_records_written(tails_df) < 50
    assert_same_rows(tails_df.drop(RECENT_SALES), summarize_series(sales_df).toArrow())
    assert tails_df.filter("store = 0 AND dept = 0").first()[RECENT_SALES] == [
        900,
        800,
        700,
    ]
