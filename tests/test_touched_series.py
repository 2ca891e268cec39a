"""Tests for merging updates into the affected series."""

import pytest

from panelcast.operators import updates
from panelcast.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    friday,
    settings,
    count_shuffle_records_written,
    make_weekly_partitioned_sales,
)


@pytest.mark.parametrize("few", [0, 10])
def test_merge_upserts_weeks_without_row_level_shuffle(spark, monkeypatch, few):
    monkeypatch.setattr(updates, "_BROADCAST_SERIES", few)
    sales = make_weekly_partitioned_sales(spark)
    rows = [
        (0, 0, friday(1), None, False),
        (0, 0, friday(2), 999.0, False),
        (77, 0, friday(0), 5.0, False),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = updates.merge_affected_series(
            sales.union(sales),
            create_local_dataframe(spark, rows, SCHEMAS["dept_sales"]),
        )
        assert count_shuffle_records_written(merged) < 200
    assert {row.store: row.weekly_sales[:4] for row in merged.collect()} == {
        0: [0, None, 999, 300],
        77: [5],
    }
