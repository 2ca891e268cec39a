"""Streaming jobs that maintain one row per series with its latest features or next forecast."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    DATE,
    KEY,
    LAG_COLUMNS,
    PREDICTION,
    ROLLING_COLUMNS,
    SERIES,
    SERIES_STATS,
)
from panelcast.functions.recent_sales import next_row_history_features
from panelcast.operators.context import get_batch_covariates, filter_by_batch_keys
from panelcast.operators.forecast import upcoming_inputs
from panelcast.operators.series import extract_packed_tails
from panelcast.operators.updates import (
    filter_valid_key_updates,
    merge_updates,
    merge_affected_series,
)
from panelcast.sources.stored_table import MicroBatchId
from panelcast.sources.tables import SalesInputs
from panelcast.streaming.batches import StreamingJob


class SeriesJob(StreamingJob):
    """Stores the latest update per key and recomputes the output row of each series affected by a batch.

    Updates are merged with the sales history on read; the history itself is never copied or modified.
    """

    def __init__(
        self, updates: DataFrame, sales: DataFrame, folder: str, table_name: str
    ):
        super().__init__(filter_valid_key_updates(updates), folder)
        self.sales = sales
        self.winners = self.table("winning_updates", KEY)
        self.series = self.table(table_name, SERIES)

    @abstractmethod
    def describe(self, series_tails: DataFrame, updates: DataFrame) -> DataFrame:
        """Compute the rows to upsert from the tails of the merged series affected by the batch's ``updates``."""

    def process(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        merge_updates(self.winners, batch_df, batch)
        latest_updates = filter_by_batch_keys(self.winners.read(), batch_df, SERIES)
        self.series.write(
            self.describe(
                extract_packed_tails(merge_affected_series(self.sales, latest_updates)),
                batch_df,
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.series.read()


class SeriesFeatures(SeriesJob):
    """Maintains the row count, statistics, lags and rolling features of each updated series for scoring."""

    def __init__(self, updates: DataFrame, sales: DataFrame, folder: str):
        super().__init__(updates, sales, folder, "series_features")

    def describe(self, series_tails: DataFrame, updates: DataFrame) -> DataFrame:
        columns = [
            *SERIES,
            "n_rows",
            "last_date",
            *SERIES_STATS,
            *LAG_COLUMNS,
            *ROLLING_COLUMNS,
        ]
        return series_tails.withColumns(next_row_history_features()).select(columns)


class SeriesScorer(SeriesJob):
    """Maintains a one-week-ahead forecast for each updated series.

    Updates affect only the lag and rolling features. ``series_stats`` and ``medians`` stay fixed at
    the values used to train the model.
    """

    def __init__(
        self,
        updates: DataFrame,
        inputs: SalesInputs,
        model: Transformer,
        series_stats: DataFrame,
        medians: Mapping[str, float],
        folder: str,
    ):
        super().__init__(updates, inputs.sales, folder, "forecasts")
        self.inputs = inputs
        self.model = model
        self.series_stats = series_stats.select(*SERIES, *SERIES_STATS)
        self.medians = medians

    def describe(self, series_tails: DataFrame, updates: DataFrame) -> DataFrame:
        next_week_df = (
            series_tails.drop(*SERIES_STATS)
            .join(
                filter_by_batch_keys(self.series_stats, updates, SERIES), SERIES, "left"
            )
            .withColumn(DATE, F.date_add("last_date", 7))
        )
        covariates = get_batch_covariates(self.inputs.covariates, updates, ["store"])
        features_df = upcoming_inputs(
            next_week_df, self.inputs._replace(covariates=covariates), self.medians
        )
        return self.model.transform(features_df).select(*KEY, PREDICTION)
