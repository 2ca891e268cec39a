"""Query plan tests for the backtest's scan of the series data."""

from panelcast.models import moments
from panelcast.plans.linear import ridge_walk_forward_backtest
from tests.test_scaling import get_query_plan


def test_fits_all_folds_in_single_scan_without_explode_or_shuffle(
    spark, awkward_dir, monkeypatch
):
    original_materialize = moments.materialize
    plans = []

    def materialize_spy(df, *args):
        plans.append(get_query_plan(df))
        return original_materialize(df, *args)

    monkeypatch.setattr(moments, "materialize", materialize_spy)
    ridge_walk_forward_backtest(spark, awkward_dir)
    (plan,) = plans
    assert plan.count("FileScan") == 1
    assert "Generate" not in plan and "Exchange" not in plan
