"""Base class for streaming jobs that process each micro-batch idempotently with ``foreachBatch``.

Sales corrections can arrive years late and must never be dropped, so no watermark can safely evict
state. State is therefore kept in stored tables, which have no size limit and can be
queried, rather than in the executors' state stores.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.folders import read_json
from panelcast.sources.stored_table import MicroBatchId, StoredTable


class StreamingJob(ABC):
    """Updates the tables in ``folder`` from a stream, resuming from the checkpoint in the same folder."""

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        """Process one micro-batch.

        On restart, Spark replays the unfinished batch with the same rows and batch number. Every write
        must pass ``batch``, so that tables that have already committed it can skip it.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the latest batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with optional trigger settings, such as ``processingTime="5 minutes"``."""
        checkpoint_dir = f"{self.folder}/checkpoint"

        def process_batch(batch_df: DataFrame, number: int) -> None:
            # A new checkpoint restarts batch numbering at 0 under a new query ID.
            self.process(
                batch_df,
                MicroBatchId(
                    read_json(self.spark, f"{checkpoint_dir}/metadata")["id"], number
                ),
            )

        writer = self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key)
