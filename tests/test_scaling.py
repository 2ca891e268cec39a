"""Tests that query plans scale to large clusters and skewed keys are split across tasks."""

import contextlib
import io
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import COVARIATES, DATE
from panelcast.models.moments import merge_serialized_moments, partial_moments
from panelcast.operators.context import join_covariates, join_stores
from panelcast.operators.partials import FAN_IN
from panelcast.operators.updates import classify_changes
from panelcast.plans import accuracy, features, ingest, linear, runs, series, updates
from tests.support import settings

# Simulate a large table with thousands of rows: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        series.sales_lags,
        series.rolling_sales_stats,
        series.expanding_series_stats,
        series.fill_weekly_grid,
    ],
    ids=lambda job: job.__name__,
)
def test_series_windows_use_one_shuffle_with_map_side_deduplication(
    spark, sample_dir, job
):
    plan_nodes = re.findall(
        r"\b(Exchange|Sort|ObjectHashAggregate)\b",
        get_query_plan(job(spark, sample_dir)),
    )
    assert plan_nodes == [
        "Sort",
        "ObjectHashAggregate",
        "Exchange",
        "ObjectHashAggregate",
    ]


@pytest.mark.parametrize(
    "job",
    [
        features.merge_sales_context,
        features.calendar_holiday_features,
        series.calendar_week_features,
        series.holiday_sales_index,
        series.markdown_sales_index,
        accuracy.error_by_segment,
        accuracy.worst_forecast_series,
        accuracy.best_model_per_series,
        accuracy.rolled_up_forecast_accuracy,
        runs.compare_run_settings,
        ingest.audit_csv_files,
        linear.ridge_walk_forward_backtest,
        updates.point_in_time_features,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_query_plan(job(spark, sample_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "temperature" not in get_query_plan(
        features.markdown_features(spark, sample_dir), "formatted"
    )
    plan = get_query_plan(runs.compare_run_settings(spark, sample_dir), "formatted")
    assert "EqualTo(metric_name,cv_mean_wmae)" in plan and "error_text" not in plan


def test_worst_forecast_series_applies_window_group_limit_before_shuffle(
    spark, sample_dir
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(accuracy.worst_forecast_series(spark, sample_dir)),
    )


@pytest.mark.parametrize("context", ["stores", "covariates"])
def test_joins_split_skewed_store_across_partitions(spark, context):
    date_expr = f"date_add(DATE '2010-01-01', int(store % 2) * 7) AS {DATE}"
    sales_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS store", "id AS dept", date_expr
    )
    stores_df = spark.range(1000).selectExpr("id AS store", "int(id) AS store_size")
    covariates_df = stores_df.selectExpr(
        "store", date_expr, *(f"1D AS {name}" for name in COVARIATES)
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = (
            join_stores(sales_df, stores_df)
            if context == "stores"
            else join_covariates(sales_df, covariates_df)
        )
        rows_with_partition_id = (
            joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert len(rows_with_partition_id) == 60_000
    assert rows_with_partition_id.task.value_counts().max() < 60_000 / 4


def test_error_bands_broadcast_instead_of_shuffling_by_model_type(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan = get_query_plan(accuracy.forecast_error_bands(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(model_type" not in plan


def test_classify_changes_avoids_shuffling_by_full_sales_key(spark):
    date_expr = f"date_add(DATE '2010-01-01', int(id) * 7) AS {DATE}"
    after_df = spark.range(30).selectExpr(
        "id % 2 AS store",
        "id % 3 AS dept",
        date_expr,
        "IF(id > 9, id, NULL) AS update_id",
    )
    with settings(spark, LARGE_DATA_CONF):
        changes_df = classify_changes(
            after_df.where("update_id IS NULL OR update_id < 25"), after_df
        )
        assert not re.search(f"Exchange .*{DATE}", get_query_plan(changes_df))
        assert dict(changes_df.groupBy("change_kind").count().collect()) == {
            "kept": 10,
            "updated": 15,
            "inserted": 5,
        }


def test_partial_moments_use_tree_aggregation(spark):
    rng = np.random.default_rng(1)
    samples = rng.normal([[1e9], [0]], 1, (2, 900))
    samples[1, rng.random(900) < 0.3] = np.nan
    table = pa.table({"x": samples[0], "y": pa.array(samples[1], from_pandas=True)})
    partials = partial_moments(
        spark.createDataFrame(table).repartition(FAN_IN + 8), ["x", "y"], F.lit(0)
    ).collect()
    assert len(partials) == 2

    moments = merge_serialized_moments(row.moments for row in partials).refilled(
        np.array([0.0, 5.0])
    )
    assert moments.n_rows == 900
    np.testing.assert_allclose(
        moments.scatter[:2, :2] / 900,
        np.cov(np.nan_to_num(samples, nan=5), ddof=0),
        atol=1e-6,
    )
