"""Versioned Parquet tables with atomic commits, so an interrupted job can be rerun safely."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.sources.folders import (
    find_last_match,
    glob_paths,
    publish_json,
    read_json,
)
from panelcast.sources.sinks import write_table


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch of a stream. A table commits each batch at most once."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str = ""
    key: list[str] = field(default_factory=list)
    # The first folder is the base snapshot; each later folder is the delta from one write.
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table stored as Parquet folders, with a versioned manifest listing the current ones.

    Every write creates a new folder and then publishes the next manifest, so readers always see a
    consistent snapshot. Appends and upserts write only the given rows as a delta; after ``compact_after``
    deltas the table is compacted into one folder. Files are never deleted, so previously read DataFrames
    stay valid. Concurrent writers are not supported.

    With a ``key``, writes are upserts. Without one, they are appends.
    The first write records the key, so readers need only the folder. With ``sort_by``, every file is
    sorted, so filters on those columns can skip most pages. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        compact_after: int = 64,
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.compact_after = compact_after
        self.sort_by = list(sort_by)
        self.options = options

    def exists(self) -> bool:
        return self._current().number > 0

    def has_batch(self, batch: MicroBatchId | None) -> bool:
        return batch is not None and batch.number <= self._current().last_batches.get(
            batch.stream, -1
        )

    def read(self) -> DataFrame:
        version = self._current()
        if not version.folders:
            raise FileNotFoundError(f"No table has been written to {self.folder}.")
        schema = StructType.fromDDL(version.schema)
        base_path, *delta_paths = (f"{self.folder}/{name}" for name in version.folders)
        if not (version.key and delta_paths):
            return self.spark.read.schema(schema).parquet(base_path, *delta_paths)

        delta_df = self.spark.read.schema(schema).parquet(*delta_paths)
        if len(delta_paths) > 1:
            latest_first_window = Window.partitionBy(version.key).orderBy(
                F.desc("_file")
            )
            delta_df = (
                delta_df.withColumn("_file", F.col("_metadata.file_path"))
                .withColumn("_age", F.row_number().over(latest_first_window))
                .filter("_age = 1")
                .drop("_file", "_age")
            )
        unchanged_df = (
            self.spark.read.schema(schema)
            .parquet(base_path)
            .join(delta_df, version.key, "left_anti")
        )
        return delta_df.unionByName(unchanged_df)

    def replace(self, df: DataFrame, batch: MicroBatchId | None = None) -> DataFrame:
        """Overwrite the table's contents with ``df`` and return the resulting table."""
        if not self.has_batch(batch):
            self._commit(df, replace(self._current(), folders=[]), batch)
        return self.read()

    def write(self, df: DataFrame, batch: MicroBatchId | None = None) -> DataFrame:
        """Append or upsert ``df`` and return the rows written. For upserts, keys must be unique within ``df``."""
        if self.has_batch(batch):
            return df.limit(0)
        version = self._current()
        if version.folders:
            df = df.to(StructType.fromDDL(version.schema))
        written_df = self._commit(df, version, batch)
        if len(version.folders) >= self.compact_after:
            self.replace(self.read())
        return written_df

    def write_new(
        self, df: DataFrame, dedup_key: Sequence[str], batch: MicroBatchId | None = None
    ) -> DataFrame:
        """Write only the rows not already in the table, as determined by :meth:`unseen`."""
        return self.write(self.unseen(df, dedup_key), batch)

    def unseen(self, df: DataFrame, dedup_key: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` on ``dedup_key`` and drop keys already in the table, using null-safe equality."""
        df = df.dropDuplicates(list(dedup_key))
        if not self.exists():
            return df
        # Semi join first, so Spark can broadcast a small batch and avoid shuffling the table.
        existing_df = (
            self.read()
            .alias("old")
            .join(df.alias("new"), _null_safe_join_conditions(dedup_key), "left_semi")
        )
        return df.alias("new").join(
            existing_df, _null_safe_join_conditions(dedup_key), "left_anti"
        )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders not referenced by the latest ``keep_versions`` versions, for a retention job to delete.

        Includes folders orphaned by failed writes, but never the folder of an in-progress write.
        """
        latest = self._current().number
        retained = range(max(1, latest + 1 - max(1, keep_versions)), latest + 1)
        in_use = {
            name
            for number in retained
            for name in read_json(self.spark, self._version_file(number))["folders"]
        }
        names = (
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.folder}/{'[0-9]' * 10}-*")
        )
        return [
            f"{self.folder}/{name}"
            for name in names
            if name not in in_use and int(name[:10]) <= latest
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:010d}.json"

    def _current(self) -> _Version:
        manifest_path = find_last_match(self.spark, f"{self.folder}/_versions/*.json")
        return (
            _Version(**read_json(self.spark, manifest_path))
            if manifest_path
            else _Version(key=self.key)
        )

    def _commit(
        self, df: DataFrame, previous: _Version, batch: MicroBatchId | None
    ) -> DataFrame:
        number = previous.number + 1
        # Folder names sort by version; read() relies on this to find the latest row for each key.
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        output_df = df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        written_df = write_table(output_df, f"{self.folder}/{name}", self.options)
        last_batches = previous.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        version = _Version(
            number,
            written_df.schema.toDDL(),
            previous.key,
            [*previous.folders, name],
            last_batches,
        )
        publish_json(self.spark, self._version_file(number), asdict(version))
        return written_df


def _null_safe_join_conditions(columns: Sequence[str]) -> list[Column]:
    return [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in columns]
