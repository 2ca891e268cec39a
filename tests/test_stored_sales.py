"""Tests for deduplicating the sales used as forecast input."""

from panelcast.operators import features
from panelcast.sources.tables import read_inputs
from tests.support import (
    assert_same_rows,
    count_shuffle_records_written,
    make_weekly_partitioned_sales,
)


def test_deduplicates_sales_without_shuffling_individual_rows(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(features, "materialize", lambda df, *_: df)
    sales_df = make_weekly_partitioned_sales(spark)
    deduplicated_df = features.with_stored_sales(
        read_inputs(spark, awkward_dir)._replace(sales=sales_df.union(sales_df))
    ).sales
    assert count_shuffle_records_written(deduplicated_df) < 50
    assert_same_rows(deduplicated_df, sales_df.toArrow())
