"""Streaming jobs that maintain weekly metrics over values that may be restated at any time."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, PREDICTION, SALES
from panelcast.operators.accuracy import measure_accuracy
from panelcast.operators.folds import distinct_dates
from panelcast.operators.series import labelled
from panelcast.operators.updates import (
    PRECEDENCE,
    filter_valid_key_updates,
    winning_updates,
)
from panelcast.sources.stored_table import MicroBatchId, StoredTable
from panelcast.streaming.batches import StreamingJob

LATE_AFTER_DAYS = 7


class WeeklyMetricsJob(StreamingJob):
    """Appends each batch to an event log and recomputes the metrics for the affected weeks.

    Aggregates are recomputed rather than adjusted by retractions, so they match a batch job over the same events.
    The log's files are sorted by week, so scans can skip the Parquet pages of unaffected weeks.
    """

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        self.events = StoredTable(self.spark, f"{folder}/events", sort_by=[DATE])
        self.totals = self.table("totals")

    @abstractmethod
    def figures(self, events: DataFrame) -> DataFrame:
        """Compute metrics from all events of the affected weeks. ``events`` may contain duplicates."""

    def process(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        self.events.write(batch_df, batch)
        is_affected_week = build_date_filter(distinct_dates(batch_df))
        metrics_df = self.figures(self.events.read().filter(is_affected_week))
        if self.totals.exists():
            metrics_df = metrics_df.unionByName(
                self.totals.read().filter(~is_affected_week)
            )
        self.totals.replace(metrics_df, batch)

    def result(self) -> DataFrame:
        return self.totals.read()


class WeeklyIntake(WeeklyMetricsJob):
    """Tracks total sales and counts of updates, late updates, series and missing values per sales week."""

    def __init__(self, updates: DataFrame, folder: str):
        super().__init__(filter_valid_key_updates(updates), folder)

    def figures(self, events: DataFrame) -> DataFrame:
        return (
            events.dropDuplicates(["update_id"])
            .groupBy(*KEY)
            .agg(
                F.count("*").alias("n_updates"),
                F.count_if(
                    F.datediff(F.col("received_at").cast("date"), DATE)
                    > LATE_AFTER_DAYS
                ).alias("n_late"),
                F.max_by(SALES, F.struct(*PRECEDENCE)).alias(SALES),
            )
            .groupBy(DATE)
            .agg(
                F.sum("n_updates").alias("n_updates"),
                F.sum("n_late").alias("n_late"),
                F.count("*").alias("n_series"),
                F.count_if(F.isnull(SALES)).alias("n_missing"),
                F.sum(SALES).alias("total_sales"),
            )
        )


class ForecastAccuracy(WeeklyMetricsJob):
    """Evaluates predictions against the latest actuals per model and week, regardless of arrival order."""

    def __init__(self, forecasts: DataFrame, updates: DataFrame, folder: str):
        predictions = forecasts.filter(F.col(PREDICTION).isNotNull())
        super().__init__(
            predictions.unionByName(
                filter_valid_key_updates(updates), allowMissingColumns=True
            ),
            folder,
        )

    def figures(self, events: DataFrame) -> DataFrame:
        actuals = labelled(winning_updates(events.filter("update_id IS NOT NULL")))
        predictions = (
            events.filter("update_id IS NULL")
            .select(*KEY, "model_type", PREDICTION)
            .distinct()
        )
        return measure_accuracy(predictions.join(actuals, KEY), ["model_type", DATE])


def build_date_filter(dates: Sequence[date]) -> Column:
    """Build a balanced OR tree of date equalities, as a long ``isin`` is pushed down to Parquet only as a range."""
    if len(dates) <= 1:
        return F.col(DATE).isin(*dates)
    middle = len(dates) // 2
    return build_date_filter(dates[:middle]) | build_date_filter(dates[middle:])
