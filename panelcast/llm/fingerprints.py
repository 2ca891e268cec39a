"""Edit-tolerant document fingerprints and near-duplicate detection by edit distance."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import deduplicate_by_id, with_struct_fields
from panelcast.llm.edit_embedding import (
    EditEmbedding,
    code_points,
    within_edit_distance,
)
from panelcast.llm.neighborhoods import build_neighborhoods, verified_components
from panelcast.llm.texts import (
    as_bytes,
    limit_arrow_batch_bytes,
    pack_binary,
    to_struct_array,
)
from panelcast.sources.sinks import materialize

# Two texts are near-duplicates if they differ by at most one edit per this many characters of the longer text.
CHARACTERS_PER_EDIT = 5


def with_fingerprints(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    embedding: EditEmbedding = EditEmbedding(),
    characters_per_edit: int = CHARACTERS_PER_EDIT,
) -> DataFrame:
    """Add a binary ``fingerprint`` of the full ``text``, in a single scan without a shuffle.

    For each additional text column ``X`` in ``compare_with``, such as an earlier crawl of the same page, also add
    ``X_fingerprint``, ``X_likeness`` (the fraction of fingerprint samples that match those of ``text``) and
    ``X_is_copy`` (whether the fingerprints share an LSH band and the exact edit distance is at most one per
    ``characters_per_edit`` characters of the longer text).

    Identical texts have identical fingerprints, and null text is treated as empty. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if characters_per_edit < 1:
        raise ValueError("There must be at least one character per edit.")
    limit_arrow_batch_bytes(docs.sparkSession)
    schema = ", ".join(
        ["fingerprint binary"]
        + [
            f"`{name}_fingerprint` binary, `{name}_likeness` double, `{name}_is_copy` boolean"
            for name in compare_with
        ]
    )

    @F.arrow_udf(schema)
    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        dict_encoded = pa.chunked_array(
            [as_bytes(column) for column in columns]
        ).dictionary_encode()
        texts = dict_encoded.chunk(0).dictionary
        text_indices, *comparison_indices = (
            chunk.indices.to_numpy() for chunk in dict_encoded.chunks
        )
        fingerprints = embedding.fingerprints(texts)
        fields = {"fingerprint": _as_binary(fingerprints[text_indices])}
        for name, other_indices in zip(compare_with, comparison_indices, strict=True):
            is_copy = embedding.share_a_band(
                fingerprints[text_indices], fingerprints[other_indices]
            )
            for row in np.flatnonzero(is_copy & (text_indices != other_indices)):
                is_copy[row] = _is_edited_copy(
                    texts[text_indices[row]].as_py(),
                    texts[other_indices[row]].as_py(),
                    characters_per_edit,
                )
            fields[f"{name}_fingerprint"] = _as_binary(fingerprints[other_indices])
            fields[f"{name}_likeness"] = (
                fingerprints[text_indices] == fingerprints[other_indices]
            ).mean(axis=1)
            fields[f"{name}_is_copy"] = is_copy
        return to_struct_array(**fields)

    return with_struct_fields(docs, compute_fingerprints("text", *compare_with), schema)


def edited_copy_groups(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    characters_per_edit: int = CHARACTERS_PER_EDIT,
    block_rows: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components by edit distance.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id)
    and ``kept``.

    Documents whose fingerprints share an LSH band are linked if their exact edit distance is at most one per
    ``characters_per_edit`` characters of the longer text, with no length limit. Identical texts are always linked;
    for other pairs, recall rises as the normalized edit distance falls. Bucket sizes are not capped.

    Null text is treated as empty. Rows are deduplicated by id, keeping the text with the smallest hash.
    Rows with a null id are never linked: each distinct text is kept, with a null component. Empty input
    gives empty output, and other columns are ignored.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS id", "nvl(text, '') AS text")
    texts_df = texts_df.withColumn("version", F.unhex(F.sha2("text", 256)))
    fingerprints_df = materialize(
        deduplicate_by_id(
            with_fingerprints(texts_df, (), embedding, characters_per_edit).drop("text")
        )
    )
    canonical_df = (
        fingerprints_df.filter("id IS NOT NULL")
        .groupBy("version", "fingerprint")
        .agg(F.min("id").alias("id"))
    )
    canonical_df = materialize(canonical_df)
    band_starts = range(
        1, embedding.n_bands * embedding.band_width + 1, embedding.band_width
    )
    band_hashes = [
        F.xxhash64(
            F.lit(start), F.substring("fingerprint", start, embedding.band_width)
        )
        for start in band_starts
    ]
    candidates_df = (
        build_neighborhoods(
            canonical_df.select("id", F.explode(F.array(*band_hashes)).alias("bucket"))
        )
        .drop("buckets")
        .join(canonical_df, "id")
        .join(texts_df.dropDuplicates(["id", "version"]), ["id", "version"])
        .withColumn("n_bytes", F.octet_length("text"))
    )
    components_df = verified_components(
        candidates_df,
        partial(_EditDistanceVerifier, embedding, characters_per_edit),
        block_rows,
    )
    component_lookup_df = canonical_df.join(components_df, "id", "left").selectExpr(
        "version", "nvl(component, id) AS component"
    )
    return (
        fingerprints_df.join(component_lookup_df, "version", "left")
        .withColumn("component_id", F.when(F.isnotnull("id"), F.col("component")))
        .selectExpr(
            "id AS doc_id", "fingerprint", "component_id", "id <=> component_id AS kept"
        )
    )


class _EditDistanceVerifier:
    def __init__(
        self, embedding: EditEmbedding, characters_per_edit: int, tile: pa.Table
    ):
        self._embedding = embedding
        self._characters_per_edit = characters_per_edit
        self._texts = as_bytes(tile["text"].combine_chunks()).to_pylist()
        self._prints = np.frombuffer(
            b"".join(tile["fingerprint"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        self._lengths = np.array([len(code_points(text)) for text in self._texts])

    def candidates(self, index: int) -> np.ndarray:
        max_edits = (
            np.maximum(self._lengths, self._lengths[index]) // self._characters_per_edit
        )
        is_candidate = np.abs(self._lengths - self._lengths[index]) <= max_edits
        is_candidate[np.flatnonzero(is_candidate)] = self._embedding.share_a_band(
            self._prints[is_candidate], self._prints[index]
        )
        return is_candidate

    def confirms(self, index: int, other_index: int) -> bool:
        return _is_edited_copy(
            self._texts[index], self._texts[other_index], self._characters_per_edit
        )


def _is_edited_copy(text: bytes, other_text: bytes, characters_per_edit: int) -> bool:
    first = code_points(text)
    second = code_points(other_text)
    return within_edit_distance(
        first, second, max(len(first), len(second)) // characters_per_edit
    )


def _as_binary(fingerprints: np.ndarray) -> pa.BinaryArray:
    return pack_binary(
        fingerprints.ravel(), np.arange(len(fingerprints) + 1) * fingerprints.shape[1]
    ).cast(pa.binary())
