"""Tests for the shuffle cost of packing series for model training."""

from statistics import mean, stdev

import pytest

from panelcast.operators.histories import pack_series
from panelcast.sources.tables import read_inputs
from tests.support import (
    friday,
    count_shuffle_records_written,
    make_weekly_partitioned_sales,
)


def test_pack_series_computes_statistics_without_shuffling_individual_rows(
    spark, awkward_dir
):
    inputs = read_inputs(spark, awkward_dir)._replace(
        sales=make_weekly_partitioned_sales(spark)
    )
    packed_df = pack_series(
        inputs, {("mean", "std"): friday(4), ("first", "none"): friday(1)}
    )
    assert count_shuffle_records_written(packed_df) < 300
    for row in packed_df.collect():
        prior_sales = row.weekly_sales[:4]
        assert (row["mean"], row["std"], row["first"]) == pytest.approx(
            (mean(prior_sales), stdev(prior_sales), prior_sales[0])
        )
        assert row["none"] is None
