"""Process the sales update feed: new weeks, late-arriving rows and corrections, each a full amount, not a delta."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, SALES, SALES_COLUMNS, SERIES
from panelcast.operators.context import filter_by_batch_keys
from panelcast.operators.series import (
    MAX_LOOKBACK,
    series_window,
    lag_fields,
    rolling_fields,
)
from panelcast.operators.weeks import deduplicate_weeks, pack_weeks
from panelcast.sources.stored_table import MicroBatchId, StoredTable

# Ordering columns for deduplication: for each key, the update with the highest values is kept.
PRECEDENCE = ["received_at", "update_id"]
# Pre-filter with a broadcast join for up to this many affected series, so a small batch does not shuffle the history.
_BROADCAST_SERIES = 20_000


def filter_valid_key_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null store, department and week."""
    return updates.dropna(subset=KEY)


def filter_missing_key_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with an incomplete key, with ``reason`` naming the first null key column."""
    reason = F.coalesce(*(F.when(F.isnull(name), f"missing_{name}") for name in KEY))
    return updates.withColumn("reason", reason).filter("reason IS NOT NULL")


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each key. Map-side aggregation deduplicates within each task, even for hot keys."""
    latest = F.max(F.struct(*PRECEDENCE, SALES, "is_holiday")).alias("latest")
    latest_updates = (
        filter_valid_key_updates(updates)
        .groupBy(*KEY)
        .agg(latest)
        .select(*KEY, "latest.*")
    )
    return latest_updates.select(*SALES_COLUMNS, *PRECEDENCE)


def to_history_schema(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and add null update metadata to match the history schema of :func:`merge_updates`."""
    null_metadata = {
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }
    return deduplicate_weeks(sales, SERIES, [SALES, "is_holiday"]).withColumns(
        null_metadata
    )


def get_or_create_history(sales: DataFrame, folder: str) -> StoredTable:
    """Return the history table in ``folder``, initializing it from ``sales`` only if it does not exist."""
    history = StoredTable(sales.sparkSession, f"{folder}/history", KEY)
    if not history.exists():
        history.replace(to_history_schema(sales))
    return history


def merge_updates(
    history: StoredTable, updates: DataFrame, batch_id: MicroBatchId | None = None
) -> DataFrame:
    """Upsert updates into the history table and return the rows written.

    Incoming updates are deduplicated against those already stored for their keys, so a late-arriving stale
    version has no effect. That lookup uses null-count statistics to skip files with no updated rows.
    """
    candidates = filter_valid_key_updates(updates).select(*SALES_COLUMNS, *PRECEDENCE)
    if history.exists():
        stored_updates = filter_by_batch_keys(
            history.read().filter("update_id IS NOT NULL"), candidates, KEY
        )
        candidates = candidates.unionByName(stored_updates)
    return history.write(winning_updates(candidates), batch_id)


def classify_changes(sales: DataFrame, merged: DataFrame) -> DataFrame:
    """Add ``change_kind`` (kept, updated or inserted) to the merged history, relative to the original ``sales``."""
    # Aggregate to one row per series: holding every key in a task would take many times their shuffle size.
    original_dates = sales.groupBy(*SERIES).agg(F.collect_set(DATE).alias("dates"))
    kind = F.when(F.array_contains("dates", F.col(DATE)), "updated").otherwise(
        "inserted"
    )
    changed = (
        merged.filter("update_id IS NOT NULL")
        .join(original_dates, SERIES, "left")
        .withColumn("change_kind", kind)
    )
    unchanged = merged.filter("update_id IS NULL").withColumn(
        "change_kind", F.lit("kept")
    )
    return unchanged.unionByName(changed.drop("dates"))


def merge_affected_series(sales: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge the latest updates into the affected series, packing each into one row. ``sales`` may contain duplicates.

    ``is_kept`` flags the weeks that were neither updated nor inserted.
    """
    n_updates, n_series = latest_updates.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*SERIES))
    ).first()
    n_rows = sales.count() + n_updates
    use_broadcast = n_series <= _BROADCAST_SERIES
    if use_broadcast:
        sales = sales.join(
            F.broadcast(latest_updates.select(SERIES).distinct()), SERIES, "left_semi"
        )
    combined = sales.select(*KEY, SALES, F.lit(True).alias("is_kept")).union(
        latest_updates.select(*KEY, SALES, F.lit(False))
    )
    merged = pack_weeks(combined, SERIES, ["is_kept", SALES], n_rows)
    return (
        merged
        if use_broadcast
        else filter_by_batch_keys(merged, latest_updates, SERIES)
    )


def history_features(sales: DataFrame) -> DataFrame:
    """Return each row's key and sales with its lag and rolling features."""
    return sales.select(*KEY, SALES).withColumns(lag_fields() | rolling_fields())


def recompute_history_features(
    sales: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Recompute :func:`history_features` for the affected rows: each upserted row and the next 52 in its series."""
    fields = lag_fields() | rolling_fields() | {"is_reached": _is_affected_by_update()}
    weeks = merge_affected_series(sales, latest_updates).select(
        *SERIES, F.inline(F.arrays_zip(DATE, SALES, "is_kept"))
    )
    return weeks.withColumns(fields).filter("is_reached").drop("is_kept", "is_reached")


def _is_affected_by_update() -> Column:
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    last_changed_date = F.max(F.when(~F.col("is_kept"), F.col(DATE))).over(
        cumulative_window
    )
    return last_changed_date >= F.coalesce(
        F.lag(DATE, MAX_LOOKBACK).over(series_window()), last_changed_date
    )
