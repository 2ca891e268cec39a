"""Tests for packing weekly rows into per-key arrays."""

from panelcast.columns import SALES, SERIES
from panelcast.operators import weeks
from panelcast.operators.updates import to_history_schema
from panelcast.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    assert_same_rows,
    friday,
    settings,
    count_shuffle_records_written,
    make_weekly_partitioned_sales,
)


def test_pack_weeks_deduplicates_and_preserves_nulls_across_buffers_tasks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(weeks, "_BUFFERED_ROWS", 4)
    monkeypatch.setattr(weeks, "_LOT_ROWS", 10)
    keys = [(1, 1), (1, None), (None, 1), (-5, 2)]
    dates = [None, friday(0), friday(3)]
    amounts = [1.5, None, -2.0]
    rows = [
        (*key, *week, False)
        for week in zip(dates, amounts, strict=True)
        for key in keys
    ]
    sales = create_local_dataframe(
        spark, rows[::-1] * 3, SCHEMAS["dept_sales"]
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        packed = weeks.pack_weeks(sales, SERIES, [SALES]).collect()
    assert sorted(map(tuple, packed), key=str) == sorted(
        ((*key, dates, amounts) for key in keys), key=str
    )
    assert weeks.pack_weeks(sales.filter("store = 9"), SERIES, [SALES]).count() == 0


def test_initial_history_avoids_row_level_shuffle(spark):
    sales = make_weekly_partitioned_sales(spark)
    history = to_history_schema(sales.union(sales))
    assert count_shuffle_records_written(history) < 50
    assert_same_rows(history.select(sales.columns), sales.toArrow())
