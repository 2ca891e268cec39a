"""Tests for the scans, shuffles and materializations needed to build the feature table."""

from panelcast.columns import ECONOMIC
from panelcast.operators import features
from tests.support import assert_same_rows
from tests.test_scaling import get_query_plan
from tests.test_series_lots import make_skewed_sales_inputs


def test_series_are_not_materialized_or_reshuffled(spark, monkeypatch):
    inputs = make_skewed_sales_inputs(spark)
    inputs = inputs._replace(sales=inputs.sales.filter("store <> 1"))
    series = features.stored_series(inputs)
    expected = features.fill_missing(
        features.unfilled_features(series), features.series_medians(series)
    )
    original_materialize = features.materialize
    materialized_columns = []

    def materialize_spy(df, *args):
        materialized_columns.append(df.columns)
        return original_materialize(df, *args)

    monkeypatch.setattr(features, "materialize", materialize_spy)
    features_df = features.feature_table(inputs)
    assert materialized_columns == [[*ECONOMIC, "n_sales"]]
    assert "Exchange" not in get_query_plan(features_df)
    assert_same_rows(features_df, expected.toArrow())


def test_learns_store_types_without_packing_series(spark, monkeypatch):
    original_learn_store_types = features.learn_store_types
    plans = []

    def learn_store_types_spy(sales, stores):
        plans.append(get_query_plan(sales))
        return original_learn_store_types(sales, stores)

    monkeypatch.setattr(features, "learn_store_types", learn_store_types_spy)
    inputs = make_skewed_sales_inputs(spark)
    features_df = features.feature_table(
        inputs._replace(sales=inputs.sales.filter("store > 0")), learn_types=True
    )
    assert ["Arrow" in plan for plan in plans] == [False]
    assert [name for name in features_df.columns if name.startswith("store_type")] == [
        "store_type_b",
        "store_type_c",
    ]
