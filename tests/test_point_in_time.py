"""Tests for point-in-time features on a series too long to copy its history into every row."""

from panelcast.columns import DATE, SALES
from panelcast.operators.point_in_time import build_point_in_time_features
from panelcast.sources.tables import SCHEMAS, create_local_dataframe


def test_rows_between_updates_share_one_history_snapshot(spark):
    date_expr = f"date_add(DATE '2010-01-01', int(id) * 7) AS {DATE}"
    sales_df = spark.range(25_000).selectExpr(
        "1L AS store", "1L AS dept", date_expr, f"double(id) AS {SALES}"
    )
    features = (
        build_point_in_time_features(
            sales_df, create_local_dataframe(spark, [], SCHEMAS["sales_updates"])
        )
        .toArrow()
        .sort_by(DATE)
    )
    assert features["n_known"].to_pylist() == list(range(25_000))
    assert features["sales_lag_52w"].to_pylist() == [None] * 52 + list(
        range(25_000 - 52)
    )
