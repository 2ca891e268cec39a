"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.corpus import all_columns, unique_column_name
from panelcast.llm.encoding import broadcast_encoder
from panelcast.llm.texts import (
    as_bytes,
    balanced_slices,
    pack_binary,
    positions_within_segments,
    unpack_binary,
)

# A sequence id stores the shard index in its high bits and the index within the shard in this many low bits.
_SEQUENCE_BITS = 32
# Every shard ends with a partially filled sequence, so limit the number of shards for small corpora.
_MIN_RUNS_PER_SHARD = 4


class BestFitPacker:
    """Best-fit bin packer that closes the fullest bin when opening another would exceed ``max_open_bins``.

    A bitmask tracks free space: bit ``f`` is set while an open bin has ``f`` free slots. The best fit for an item
    is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not go into a sequence of {self._capacity}."
            )
        if self._spaces >> length:
            bin_id, free = self._take(length)
        else:
            if self.n_open == self._limit and length < self._capacity:
                self._take(0)
            bin_id, free = self.n_bins, self._capacity
            self.n_bins += 1
        if free > length:
            self._bins[free - length].append(bin_id)
            self._spaces |= 1 << (free - length)
            self.n_open += 1
        return bin_id, self._capacity - free

    def _take(self, min_free: int) -> tuple[int, int]:
        """Remove the fullest open bin with at least ``min_free`` free slots and return its id and free space."""
        fit_mask = self._spaces >> min_free
        free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins[free].pop()
        if not self._bins[free]:
            self._spaces ^= 1 << free
        self.n_open -= 1
        return bin_id, free


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split only documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every row is treated
    as a document, including duplicates and rows with a null id. Other columns are dropped.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for rows in balanced_slices(unpack_binary(texts)[1]):
                ids, offsets = get_encoder().documents(texts[rows], end_id)
                counts = -(-np.diff(offsets) // capacity)
                doc_idx = np.repeat(np.arange(len(counts)), counts)
                piece_idx = positions_within_segments(counts)
                piece_offsets = np.append(
                    offsets[doc_idx] + piece_idx * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": pack_binary(ids, piece_offsets).cast(pa.binary()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, expected_pieces: int, open_bins: int = 4096
) -> DataFrame:
    """Pack pieces contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Pieces are randomly assigned to runs of about ``open_bins`` pieces, and several runs form a shard. Each task
    streams its shard through :class:`BestFitPacker` in bounded memory, with each run sorted by descending length.
    Duplicate pieces are assigned independently, however many there are. ``expected_pieces`` only sets the number
    of runs and shards, so the document count is a sufficient estimate.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Ties are
    broken by a hash. Empty input yields no sequences. Each length must be between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_runs = max(1, math.ceil(expected_pieces / open_bins))
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(math.ceil(n_runs / _MIN_RUNS_PER_SHARD), n_partitions)
    shuffle_key_col = unique_column_name(pieces, "ticket")
    run = F.pmod(F.col(shuffle_key_col), F.lit(n_runs))
    shard = run % n_shards
    sharded_pieces = (
        # Sort first so that a retried task assigns the same shuffle keys regardless of input row order.
        pieces.sortWithinPartitions(F.xxhash64(*_hashable_columns(pieces)))
        .withColumn(shuffle_key_col, F.xxhash64(F.monotonically_increasing_id()))
        .repartitionById(n_shards, shard.cast("int"))
        .sortWithinPartitions(run, F.desc("length"), shuffle_key_col)
        .select(
            F.shiftleft(shard, _SEQUENCE_BITS).alias("first_id"),
            F.struct(*all_columns(pieces)).alias("piece"),
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        for batch in batches:
            placements = map(packer.place, batch["piece"].field("length").to_pylist())
            bin_ids, offsets = np.array(list(placements), np.int64).reshape(-1, 2).T
            sequence_ids = batch["first_id"].to_numpy() + bin_ids
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    schema = (
        StructType([sharded_pieces.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sharded_pieces.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting those that contain maps to strings because Spark cannot hash maps."""
    typed_columns = zip(all_columns(df), df.dtypes, strict=True)
    return [
        column.cast("string") if "map<" in dtype else column
        for column, (_, dtype) in typed_columns
    ]
