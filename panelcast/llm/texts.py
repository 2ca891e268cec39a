"""Helpers for processing text batches as flat NumPy buffers within a task. Null texts are treated as empty."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use 10-40x the memory of the input text, so Arrow batches are processed in slices.
BATCH_BYTES = 1 << 20
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 16 << 20


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 16 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and text batches always reach the 64 MB default.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    return pc.fill_null(texts.cast(pa.large_binary()), b"")


def unpack_binary(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and its offsets: the start of each text, plus the end of the last."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the segments of ``values`` between consecutive offsets as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def balanced_slices(
    offsets: np.ndarray, max_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_size``. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def make_text_udf(
    func: Callable[[pa.LargeBinaryArray], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to complete texts in batches of about 1 MB."""
    limit_arrow_batch_bytes(SparkSession.active())

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(as_bytes, batches):
            for row_slice in balanced_slices(unpack_binary(texts)[1]):
                yield func(texts[row_slice])

    return text_udf


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices of text ``i``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeBinaryArray


def split_words(texts: pa.LargeBinaryArray, separators: bytes = b"") -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace and any additional ASCII ``separators``."""
    data, offsets = unpack_binary(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = pack_binary(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
    encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    empty_idx = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
    starts = tokens.offsets.to_numpy()
    return TokenizedTexts(
        np.delete(encoded.indices.to_numpy(), empty_idx),
        starts - np.searchsorted(empty_idx, starts),
        encoded.dictionary,
    )
