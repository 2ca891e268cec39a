"""Left joins that enrich sales rows with store, covariate and holiday columns.

The joins have no broadcast hints: Spark broadcasts a side when it is below the size threshold, and
above it adaptive query execution (AQE) splits the skewed partitions of a very large store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import COVARIATES, DATE, STORE_WEEK
from panelcast.operators.ordering import allow_skew_join


def join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    return rows.join(stores, "store", "left")


def join_covariates(
    rows: DataFrame, covariates: DataFrame, columns: Sequence[str] = COVARIATES
) -> DataFrame:
    """Left join covariates on store and exact date, excluding the covariate table's holiday flag."""
    weekly_covariates = covariates.dropDuplicates(STORE_WEEK).select(
        "store", F.unix_date(DATE).alias("day"), *columns
    )
    # Joining on the day number rather than the deduplication key forces a separate shuffle on both
    # sides of the join, which AQE needs to split the skewed partitions of a very large store.
    joined = rows.withColumn("day", F.unix_date(DATE)).join(
        weekly_covariates, ["store", "day"], "left"
    )
    return joined.select(*rows.columns, *columns)


def join_holidays(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``holiday`` column with the holiday name for each row's date, or null if there is none."""
    return rows.join(holidays, DATE, "left").select(*rows.columns, "holiday")


def merge_context(
    rows: DataFrame, stores: DataFrame, covariates: DataFrame
) -> DataFrame:
    """Add store type, store size and weekly covariates without dropping or duplicating rows."""
    return join_covariates(join_stores(rows, stores), covariates)


def filter_by_batch_keys(
    rows: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key appears in the batch.

    If ``rows`` may contain duplicates, deduplicate it before calling. When the batch is small enough to
    broadcast, Spark pushes this semi join below the deduplication, so unmatched rows are never shuffled.
    """
    return rows.join(
        allow_skew_join(batch.select(*key).distinct()), list(key), "left_semi"
    )


def get_batch_covariates(
    covariates: DataFrame, batch: DataFrame, key: Sequence[str] = STORE_WEEK
) -> DataFrame:
    """Return the deduplicated covariates that match the batch's keys."""
    return filter_by_batch_keys(covariates.dropDuplicates(STORE_WEEK), batch, key)
