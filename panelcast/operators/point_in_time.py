"""Point-in-time lag and rolling features that prevent leakage from late-arriving rows and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, SALES, SERIES
from panelcast.operators.histories import AMOUNTS, N_EARLIER, with_history_features
from panelcast.operators.updates import PRECEDENCE, filter_valid_key_updates

# The weekly run starts at 00:00 UTC on this day.
RUN_DAY = "Sunday"
_MIN_DATE = "DATE '0001-01-01'"


def build_point_in_time_features(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every row of the merged history with its history features as of the last weekly run before its date.

    ``as_of_date`` is the date of that run, and ``n_known`` counts the earlier rows available to it. Rows in
    ``sales`` are treated as always available. Both inputs may contain duplicates.

    A series' known history changes only at runs that pick up an update for it. One snapshot is built for each
    interval between such runs, and all rows in that interval compute their features from it.
    """
    run_date = f"next_day(date_sub(v.{DATE}, 8), '{RUN_DAY}')"
    row_struct = (
        f"struct(v.{DATE} AS {DATE}, {run_date} AS as_of_date, v.{SALES} AS {SALES})"
    )
    latest_versions = f"transform(filter(versions, v -> v.known_until IS NULL), v -> {row_struct}) AS final"
    change_dates = f"sort_array(array_union(array({_MIN_DATE}), array_compact(versions.known_from))) AS changes"
    intervals = "inline(arrays_zip(changes, slice(changes, 2, size(changes)))) AS (since, until)"
    interval_weeks = f"filter(final, w -> coalesce(w.as_of_date, {_MIN_DATE}) >= since AND (w.as_of_date >= until) IS NOT TRUE)"
    is_known = f"v.{DATE} IS NOT NULL AND v.known_from <= since AND (v.known_until <= since) IS NOT TRUE"
    # Sorting is needed only when the snapshot is missing the row's week but contains later weeks.
    n_known = f"""coalesce(
        nullif(int(array_position(dates, {DATE})), 0) - 1,
        IF(try_element_at(dates, -1) < {DATE}, size(dates), NULL),
        int(array_position(sort_array(array_append(dates, {DATE})), {DATE})) - 1,
        0
    )"""
    as_of_history = (
        _build_sales_versions(sales, updates)
        .selectExpr("*", latest_versions, change_dates)
        .selectExpr(*SERIES, "versions", "final", intervals)
        .selectExpr(
            *SERIES,
            f"{interval_weeks} AS weeks",
            f"filter(versions, v -> {is_known}) AS known",
        )
        .selectExpr(
            *SERIES, "weeks", f"known.{DATE} AS dates", f"known.{SALES} AS {AMOUNTS}"
        )
        .selectExpr(*SERIES, "inline(weeks)", "dates", AMOUNTS)
        .withColumn(N_EARLIER, F.expr(n_known))
        .withColumn("n_known", F.col(N_EARLIER).cast("bigint"))
    )
    return with_history_features(as_of_history.drop("dates"), newest_first=True)


def _build_sales_versions(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Collect each series' sales versions in date order, each valid for the runs in ``[known_from, known_until)``.

    Only the latest update per key between two runs is kept. Updates are partially aggregated before the shuffle,
    so the date range bounds the number of versions per series, however often it is restated.
    """
    base_versions = sales.selectExpr(*KEY, SALES, f"{_MIN_DATE} AS known_from")
    update_versions = (
        filter_valid_key_updates(updates)
        .groupBy(
            *KEY,
            F.next_day(F.col("received_at").cast("date"), RUN_DAY).alias("known_from"),
        )
        .agg(F.max(F.struct(*PRECEDENCE, SALES))[SALES].alias(SALES))
    )
    sorted_versions = F.sort_array(
        F.collect_set(F.struct(DATE, "known_from", SALES))
    ).alias("versions")
    known_until = f"IF(next.{DATE} <=> v.{DATE}, next.known_from, NULL) AS known_until"
    add_end_date = f"(v, next) -> struct(v.{DATE} AS {DATE}, v.{SALES} AS {SALES}, v.known_from AS known_from, {known_until})"
    return (
        base_versions.unionByName(update_versions)
        .groupBy(*SERIES)
        .agg(sorted_versions)
        .withColumn(
            "versions",
            F.expr(
                f"zip_with(versions, slice(versions, 2, size(versions)), {add_end_date})"
            ),
        )
    )
