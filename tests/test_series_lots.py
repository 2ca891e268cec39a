"""Tests for joining sales, covariates and stores, range-partitioned by series key."""

from panelcast.columns import COVARIATES, DATE, SERIES
from panelcast.operators import weeks
from panelcast.operators.histories import pack_series
from panelcast.sources.tables import SCHEMAS, SalesInputs, create_local_dataframe
from tests.support import friday, settings
from tests.test_scaling import get_query_plan

KEYS = [
    (None, 1),
    (-4, None),
    (-4, 2),
    *((1, dept) for dept in range(30)),
    (2, 1),
    (7, 1),
]


def make_skewed_sales_inputs(spark) -> SalesInputs:
    """Build inputs with duplicates, null keys, a skewed store, a store listed twice and one with no lookup rows."""
    dates = [None, friday(0), friday(1), friday(2)]
    tables = {
        "dept_sales": [
            (*key, week_date, 5.0, False) for week_date in dates for key in KEYS[::-1]
        ]
        * 2,
        "stores": [
            (None, "C", 9),
            (-4, "A", 1),
            (1, "B", 2),
            (2, "C", 3),
            (2, "C", 3),
            (3, "A", 4),
        ],
        "covariates": [
            (store, week_date, *[10.0 * (store or 0) + week] * len(COVARIATES), False)
            for store in (None, -4, 1, 2, 3, 1)
            for week, week_date in enumerate(dates[:-1])
        ],
        "holiday_weeks": [
            (None, "labor_day"),
            (friday(1), "super_bowl"),
            (friday(1), "christmas"),
        ],
    }
    return SalesInputs(
        *(
            create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(2)
            for name, rows in tables.items()
        )
    )


def test_pack_series_sorts_in_one_shuffle_and_replicates_lookup_rows_for_skewed_store(
    spark, monkeypatch
):
    for name in ("_BUFFERED_ROWS", "_LOT_ROWS", "_MIN_LOT_ROWS"):
        monkeypatch.setattr(weeks, name, 40)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        packed_df = pack_series(make_skewed_sales_inputs(spark), {})
        assert get_query_plan(packed_df).count("Exchange") == 1
        rows = packed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert [tuple(row[name] for name in SERIES) for row in rows] == [
        *KEYS[:-1],
        (2, 1),
        (7, 1),
    ]
    assert len({row.task for row in rows if row.store == 1}) > 3
    for row in rows:
        expected_cpi = (
            [10.0 * row.store + week for week in (1, 2)]
            if row.store in (-4, 1, 2)
            else [None, None]
        )
        assert row[DATE] == [None, friday(0), friday(1), friday(2)]
        assert row.cpi == [None, *expected_cpi, None]
        assert row.holiday == [None, None, "christmas", None]
        assert row.store_size == {-4: 1, 1: 2, 2: 3}.get(row.store)
