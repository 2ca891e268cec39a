"""Read and write fixed-length token sequences as Arrow stream files that a trainer can memory-map.

Documents are concatenated in ascending ``doc_id`` order. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``document_start``: a fixed-size list of booleans, true for the first token of a document;
- ``doc_ids``: the ids of the documents that start in the sequence.

Documents never span files. A ``manifest`` table in the same directory lists the files and is committed
only after all of them are complete.
"""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.encoding import broadcast_encoder
from panelcast.llm.texts import (
    as_bytes,
    balanced_slices,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from panelcast.sources.folders import qualify_path
from panelcast.sources.sinks import write_table

_MANIFEST_SCHEMA = (
    "file string, n_sequences bigint, n_documents bigint, n_tokens bigint"
)


class _Stretch(NamedTuple):
    """A contiguous chunk of token ids, with the offsets and ids of the documents that start in it."""

    ids: np.ndarray
    starts: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def empty(cls) -> "_Stretch":
        return cls(np.empty(0, "<u4"), np.empty(0, np.int64), pa.array([], pa.int64()))

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        starts = np.append(self.starts, len(self.ids) + other.starts)
        return _Stretch(
            np.append(self.ids, other.ids),
            starts,
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def split(self, offset: int) -> tuple["_Stretch", "_Stretch"]:
        doc_idx = int(np.searchsorted(self.starts, offset))
        return (
            _Stretch(self.ids[:offset], self.starts[:doc_idx], self.doc_ids[:doc_idx]),
            _Stretch(
                self.ids[offset:],
                self.starts[doc_idx:] - offset,
                self.doc_ids[doc_idx:],
            ),
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, write the files to a new directory and return the manifest.

    Each task streams one ``doc_id`` range partition into files of about ``file_tokens`` tokens. A file is
    moved to its final path only when complete, and retries are idempotent: they write the same bytes to
    the same path. ``output_dir`` must be on a file system accessible to both Spark and PyArrow.

    A null or empty text produces only the EOS token. Every row is treated as a document: rows with the same
    ``doc_id`` are ordered by text hash, and null ids sort last. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    output_dir = qualify_path(docs.sparkSession, output_dir)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Stretch]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for row_slice in balanced_slices(unpack_binary(texts)[1]):
                ids, offsets = get_encoder().documents(texts[row_slice], eos_id)
                yield _Stretch(ids, offsets[:-1], batch["doc_id"][row_slice])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = tokenize_batches(batches)
        for file_idx, first_chunk in zip(count(), chunks):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}.arrows"
            )
            id_type = (
                pa.uint16()
                if max(get_encoder().vocabulary_size - 1, eos_id) < 2**16
                else pa.uint32()
            )
            schema = _file_schema(id_type, sequence_length)
            file_stats = _write_file(
                f"{output_dir}/{file_name}",
                schema,
                chain([first_chunk], chunks),
                file_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(*sort_keys)
    return write_table(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
        f"{output_dir}/manifest",
    )


def read_token_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct tokenized documents from a directory of token files.

    Returns ``doc_id``, ``start`` (the global token offset, excluding padding), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Both ``n_tokens`` and ``ids`` include the EOS token.
    """
    input_dir = qualify_path(spark, input_dir)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    # An unpartitioned window is safe here because the manifest has only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            position = entry["start"]
            for ids, starts, doc_ids in _iter_document_chunks(
                f"{input_dir}/{entry['file']}"
            ):
                offsets = np.append(starts, len(ids))
                columns = {
                    "doc_id": doc_ids,
                    "start": position + starts,
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    columns | {"ids": pack_binary(ids, offsets).cast(pa.binary())}
                )
                position += len(ids)

    files_df = manifest.select("file", start_offset.alias("start")).repartition(
        max(1, manifest.count())
    )
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random access to the sequences in a local file. Token ids and masks are views of the memory-mapped file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(os.fspath(path))))
        self._offsets = sizes_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        index = range(len(self))[index]
        batch_idx = np.searchsorted(self._offsets, index, "right") - 1
        batch = self._batches[batch_idx]
        return {
            name: batch[name][index - self._offsets[batch_idx]].values
            for name in batch.schema.names
        }


def _file_schema(id_type: pa.DataType, length: int) -> pa.Schema:
    ids_type = pa.list_(id_type, length)
    mask_type = pa.list_(pa.bool_(), length)
    doc_ids_type = pa.list_(pa.int64())
    return pa.schema(
        {
            "input_ids": ids_type,
            "attention_mask": mask_type,
            "document_start": mask_type,
            "doc_ids": doc_ids_type,
        }
    )


def _write_file(
    uri: str, schema: pa.Schema, chunks: Iterator[_Stretch], target_tokens: int
) -> dict[str, int]:
    """Write chunks of complete documents until the iterator is exhausted or the file reaches ``target_tokens``."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    sequence_length = schema.field("input_ids").type.list_size
    buffer = _Stretch.empty()
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for chunk in chunks:
            buffer = buffer.followed_by(chunk)
            full_sequences, buffer = buffer.split(
                len(buffer.ids) // sequence_length * sequence_length
            )
            writer.write_batch(_to_sequence_batch(full_sequences, schema))
            n_documents += len(chunk.starts)
            n_tokens += len(chunk.ids)
            if n_tokens >= target_tokens:
                break
        writer.write_batch(_to_sequence_batch(buffer, schema))
    fs.move(temp_path, path)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed pages.
    pa.default_memory_pool().release_unused()
    return {
        "n_sequences": -(-n_tokens // sequence_length),
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _to_sequence_batch(chunk: _Stretch, schema: pa.Schema) -> pa.RecordBatch:
    """Convert a chunk to a batch of fixed-length sequences, padding the last one with token id 0."""
    sequence_type = schema.field("input_ids").type
    sequence_length = sequence_type.list_size
    n_tokens = len(chunk.ids)
    padded_size = -(-n_tokens // sequence_length) * sequence_length
    ids = np.zeros(padded_size, sequence_type.value_type.to_pandas_dtype())
    mask, is_start = np.zeros((2, padded_size), bool)
    ids[:n_tokens], mask[:n_tokens], is_start[chunk.starts] = chunk.ids, True, True
    doc_id_offsets = np.searchsorted(
        chunk.starts, np.arange(0, padded_size + 1, sequence_length)
    ).astype(np.int32)
    token_columns = [
        pa.FixedSizeListArray.from_arrays(values, sequence_length)
        for values in (ids, mask, is_start)
    ]
    return pa.record_batch(
        [*token_columns, pa.ListArray.from_arrays(doc_id_offsets, chunk.doc_ids)],
        schema=schema,
    )


def _iter_document_chunks(uri: str) -> Iterator[_Stretch]:
    """Stream a token file in chunks aligned to document boundaries."""
    fs, path = _resolve_filesystem(uri)
    buffer = _Stretch.empty()
    with fs.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids, mask, is_start, doc_ids = (
                column.flatten() for column in batch.columns
            )
            starts = np.flatnonzero(is_start.to_numpy(zero_copy_only=False))
            buffer = buffer.followed_by(
                _Stretch(ids.to_numpy()[: mask.true_count], starts, doc_ids)
            )
            if len(buffer.starts) > 1:
                complete_docs, buffer = buffer.split(buffer.starts[-1])
                yield complete_docs
    yield buffer
    pa.default_memory_pool().release_unused()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
