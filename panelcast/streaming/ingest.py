"""Streaming jobs that ingest incoming rows into stored tables."""

from pyspark.sql import DataFrame

from panelcast.columns import ECONOMIC, SALES_COLUMNS
from panelcast.functions.promotions import MARKDOWN_SUMMARY, markdown_fields
from panelcast.operators.context import (
    get_batch_covariates,
    join_holidays,
    merge_context,
)
from panelcast.operators.updates import (
    filter_valid_key_updates,
    filter_missing_key_updates,
    merge_updates,
    get_or_create_history,
)
from panelcast.sources.csv_files import bad_lines, parse_valid_rows
from panelcast.sources.csv_layouts import CsvLayout
from panelcast.sources.stored_table import MicroBatchId
from panelcast.streaming.batches import StreamingJob


class CsvLoader(StreamingJob):
    """Loads a stream of CSV lines into a typed, deduplicated table and quarantines invalid lines."""

    def __init__(self, lines: DataFrame, layout: CsvLayout, folder: str):
        super().__init__(lines, folder)
        self.layout = layout
        self.loaded = self.table(layout.table)
        self.quarantine = self.table("quarantine")

    def process(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        self.quarantine.write(bad_lines(batch_df, self.layout), batch)
        parsed_df = parse_valid_rows(batch_df, self.layout)
        self.loaded.write_new(parsed_df, parsed_df.columns, batch)

    def result(self) -> DataFrame:
        return self.loaded.read()


class HistoryUpserter(StreamingJob):
    """Upserts updates into a history table initialized from ``sales`` and quarantines those with missing keys."""

    def __init__(self, updates: DataFrame, sales: DataFrame, folder: str):
        super().__init__(updates, folder)
        self.history = get_or_create_history(sales, folder)
        self.quarantine = self.table("quarantine")

    def process(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        self.quarantine.write_new(
            filter_missing_key_updates(batch_df), ["update_id"], batch
        )
        merge_updates(self.history, batch_df, batch)

    def result(self) -> DataFrame:
        return self.history.read().select(*SALES_COLUMNS, "update_id")


class UpdateEnricher(StreamingJob):
    """Appends each update once, even if superseded, enriched with store, covariate, promotion and holiday columns."""

    def __init__(
        self,
        updates: DataFrame,
        stores: DataFrame,
        covariates: DataFrame,
        holidays: DataFrame,
        folder: str,
    ):
        super().__init__(filter_valid_key_updates(updates), folder)
        self.stores = stores
        self.covariates = covariates
        self.holidays = holidays
        self.enriched = self.table("enriched_updates")

    def process(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        new_updates = self.enriched.unseen(batch_df, ["update_id"])
        enriched_df = join_holidays(
            merge_context(
                new_updates,
                self.stores,
                get_batch_covariates(self.covariates, batch_df),
            ),
            self.holidays,
        )
        context_columns = [
            "store_type",
            "store_size",
            "temperature",
            "fuel_price",
            *ECONOMIC,
            "holiday",
            *MARKDOWN_SUMMARY,
        ]
        self.enriched.write(
            enriched_df.withColumns(markdown_fields()).select(
                "update_id", *SALES_COLUMNS, *context_columns
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.enriched.read()
