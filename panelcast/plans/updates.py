"""Batch jobs that apply the sales update feed to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import KEY, SALES_COLUMNS
from panelcast.operators.point_in_time import build_point_in_time_features
from panelcast.operators.updates import (
    classify_changes,
    history_features,
    filter_missing_key_updates,
    merge_updates,
    get_or_create_history,
    recompute_history_features,
)
from panelcast.sources.folders import resolve_output_folder
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_series, read_table


def upsert_sales_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the history table and return the history with each row's change type.

    The first call initializes the history from the sales table. Updates with an incomplete key are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir, "history")
    sales = read_table(spark, data_dir, "dept_sales")
    updates = read_table(spark, data_dir, "sales_updates")
    history = get_or_create_history(sales, folder)
    StoredTable(spark, f"{folder}/quarantine").write_new(
        filter_missing_key_updates(updates), ["update_id"]
    )
    merge_updates(history, updates)
    return classify_changes(sales, history.read()).select(
        *SALES_COLUMNS, "update_id", "change_kind"
    )


def refresh_series_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute lag and rolling features only for rows affected by the updates, and return those rows.

    The first call initializes the feature table from the sales table. After the merge, it matches a full
    rebuild from the updated history. The latest update per key is saved, so feeds may arrive out of order.
    """
    folder = resolve_output_folder(spark, output_dir, "history-features")
    feature_table = StoredTable(spark, f"{folder}/history_features", KEY)
    if not feature_table.exists():
        feature_table.replace(history_features(read_series(spark, data_dir)))
    applied_updates = StoredTable(spark, f"{folder}/applied_updates", KEY)
    latest_updates = merge_updates(
        applied_updates, read_table(spark, data_dir, "sales_updates")
    )
    return feature_table.write(
        recompute_history_features(feature_table.read(), latest_updates)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales row's lags and rolling statistics from data available as of the preceding weekly run."""
    return build_point_in_time_features(
        read_table(spark, data_dir, "dept_sales"),
        read_table(spark, data_dir, "sales_updates"),
    )
