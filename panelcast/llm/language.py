"""Language identification using a byte-level bidirectional GRU over the full text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import uniform, with_struct_fields
from panelcast.llm.gru import ByteGRU
from panelcast.llm.texts import (
    sizes_to_offsets,
    positions_within_segments,
    to_struct_array,
    make_text_udf,
)
from panelcast.sources.tables import create_local_dataframe

UNDETERMINED = "und"

# Window size in bytes (for both training and inference), and the number of windows per inference batch.
_WINDOW, _WINDOWS_AT_ONCE = 64, 512
# Deliberately not a multiple of the window size, so that training also sees end-of-text padding.
_EXCERPT_BYTES = 1000
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, lang_score double"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is ``None`` if there was no training data."""

    languages: tuple[str, ...]
    network: ByteGRU | None

    def predict(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over all bytes of the text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = self._readable(texts)
        if len(valid_indices):
            windows, mask, window_counts = _to_padded_windows(
                texts.take(valid_indices).to_pylist()
            )
            text_indices = np.repeat(np.arange(len(valid_indices)), window_counts)
            prob_sums = np.zeros((len(valid_indices), len(self.languages)))
            for batch, probs in self._label(windows):
                np.add.at(
                    prob_sums,
                    text_indices[batch],
                    (probs * mask[batch].T[:, None]).sum(axis=0).T.astype(float),
                )
            predictions[valid_indices] = np.array(self.languages, object)[
                prob_sums.argmax(axis=1)
            ]
            scores[valid_indices] = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), lang_score=scores
        )

    def spans(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Segment each text into contiguous byte spans with the same predicted language."""
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        valid_indices = self._readable(texts)
        if len(valid_indices):
            windows, mask, window_counts = _to_padded_windows(
                texts.take(valid_indices).to_pylist()
            )
            labels = np.concatenate(
                [
                    probs.argmax(axis=1).T.astype(np.int16)
                    for _, probs in self._label(windows)
                ]
            )
            for row, (start_window, end_window) in zip(
                valid_indices, pairwise(sizes_to_offsets(window_counts)), strict=True
            ):
                byte_labels = labels[start_window:end_window][
                    mask[start_window:end_window]
                ]
                boundaries = [
                    0,
                    *(np.flatnonzero(np.diff(byte_labels)) + 1),
                    len(byte_labels),
                ]
                spans[row] = [
                    (self.languages[byte_labels[start]], start, end)
                    for start, end in pairwise(boundaries)
                ]
        span_type = pa.struct(
            {"lang": pa.string(), "start_byte": pa.int64(), "end_byte": pa.int64()}
        )
        return pa.array(spans, pa.list_(span_type))

    def _readable(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        has_letter = pc.match_substring_regex(
            texts.view(pa.large_string()), _LETTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        return np.flatnonzero(has_letter & bool(self.languages))

    def _label(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            yield batch, self.network.probabilities(windows[batch])


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Spark samples at most ``max_documents`` distinct texts, roughly balanced across languages, and takes
    1,000 bytes from each at a random offset. The network is trained on this bounded sample, which is independent
    of partitioning and row order. Increase ``units`` and ``steps`` for many or closely related languages.
    """
    labeled_df = docs.filter(F.isnotnull("lang")).select("lang", "text")
    language_counts = labeled_df.groupBy("lang").count().take(max_documents + 1)
    if len(language_counts) > max_documents:
        raise ValueError(
            f"A sample of {max_documents} documents cannot hold all languages."
        )
    # Stratify the sample: scaling by document count gives each language about one document per unit of rank.
    sample_rank = uniform(F.lit(seed), "text") * F.col("size")
    start = (
        F.floor(
            uniform("text", F.lit(seed))
            * F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0))
        )
        + 1
    )
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int"), _EXCERPT_BYTES
    )
    sample = (
        labeled_df.join(
            F.broadcast(
                create_local_dataframe(
                    docs.sparkSession, language_counts, "lang string, size bigint"
                )
            ),
            "lang",
        )
        .filter(
            (sample_rank < max_documents / max(len(language_counts), 1))
            & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select(sample_rank.alias("rank"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang")
        .take(max_documents)
    )
    if not sample:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in sample})
    windows, mask, window_counts = _to_padded_windows([row.excerpt for row in sample])
    rng = np.random.default_rng(seed)
    network = ByteGRU.initial(len(languages), units, units // 2, rng)
    network.train(
        windows,
        np.repeat([languages.index(row.lang) for row in sample], window_counts),
        mask,
        steps,
        rng,
    )
    return LanguageModel(tuple(languages), network)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, using the full text and no other columns.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is
    untrained. Ties are broken by language sort order. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs, _predict_language(model, text_col), _PREDICTION_SCHEMA
    )


def with_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans`` for segmenting multilingual texts: ``lang``, ``start_byte`` and ``end_byte`` (exclusive).

    Texts that :func:`with_language` labels ``und`` have no spans.
    """
    spans_udf = make_text_udf(
        model.spans, "array<struct<lang: string, start_byte: bigint, end_byte: bigint>>"
    )
    return docs.withColumn("lang_spans", spans_udf(text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A text split evenly between two languages scores just
    under 0.5 and is kept by default. Texts without letters are always dropped. An untrained model keeps all others.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = _predict_language(model, "text")
    return docs.filter(
        prediction["lang_pred"].isin(*(languages or model.languages))
        & (prediction["lang_score"] >= min_score)
    )


def _predict_language(model: LanguageModel, text_col: str) -> Column:
    return make_text_udf(model.predict, _PREDICTION_SCHEMA)(text_col)


def _to_padded_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as zero-padded byte windows, a mask of the non-padding bytes, and the window count per text."""
    sizes = np.array([len(text) for text in texts])
    window_counts = -(-sizes // _WINDOW)
    padded = b"".join(
        text.ljust(count * _WINDOW, b"\0")
        for text, count in zip(texts, window_counts.tolist(), strict=True)
    )
    remaining_bytes = (
        np.repeat(sizes, window_counts)
        - positions_within_segments(window_counts) * _WINDOW
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW),
        np.arange(_WINDOW) < remaining_bytes[:, None],
        window_counts,
    )
