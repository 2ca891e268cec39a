"""Tests for computing quantiles from per-task partial bucket counts."""

from panelcast.operators import quantiles
from tests.support import count_shuffle_records_written


def test_partial_counts_are_aggregated_before_replication_to_expanding_groups(
    spark, monkeypatch
):
    original_materialize = quantiles.materialize
    shuffle_record_counts = []

    def materialize_spy(df):
        shuffle_record_counts.append(count_shuffle_records_written(df))
        return original_materialize(df)

    monkeypatch.setattr(quantiles, "materialize", materialize_spy)
    values_df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "0 AS block", "double(id % 3) AS x"
    )
    counts_df = values_df.selectExpr(
        "block", "0 AS column_index", "1L AS n", "x AS low", "x AS high"
    )
    medians_df = quantiles.exact_quantiles(
        values_df,
        ["x"],
        [0.5],
        expanding=quantiles.ExpandingGroups("block", 4),
        counted=counts_df,
    )
    assert [(row.n_values, row.quantile) for row in medians_df.collect()] == [
        (3000, 1)
    ] * 5
    assert sum(shuffle_record_counts) < 100
