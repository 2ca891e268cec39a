"""Tests for how forecast explanations load the latest sales for each series."""

from panelcast.operators import series
from panelcast.operators.features import stored_series
from panelcast.operators.forecast import next_week_inputs, packed_next_week_inputs
from panelcast.plans.linear import explain_forecasts
from panelcast.sources.tables import read_inputs
from tests.support import assert_same_rows


def test_explanations_do_not_repack_weekly_sales(spark, awkward_dir, monkeypatch):
    monkeypatch.delattr(series, "pack_weeks")
    n_series = (
        read_inputs(spark, awkward_dir).sales.select("store", "dept").distinct().count()
    )
    assert len(explain_forecasts(spark, awkward_dir).collect()) == n_series


def test_packed_next_week_inputs_match_unpacked_with_duplicate_stores(
    spark, awkward_dir
):
    inputs = read_inputs(spark, awkward_dir)
    inputs = inputs._replace(stores=inputs.stores.union(inputs.stores))
    expected = next_week_inputs(inputs, {"cpi": 1.5}).toArrow()
    assert_same_rows(
        packed_next_week_inputs(stored_series(inputs), inputs, {"cpi": 1.5}), expected
    )
