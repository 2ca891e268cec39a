"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document gets a few *half keys*
of a few minhashes each, and every pair of half keys forms the key of one table: 96 minhashes yield 276
tables that would otherwise require 2,208. Documents that collide in a table are compared on their full shingle sets.

Documents that only share a long passage also produce many collisions. Most are pruned before pairing
by counting the shingles unique to each document, which add to every union but never to an intersection.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import (
    all_columns,
    deduplicate_by_id,
    unique_column_name,
    with_struct_fields,
)
from panelcast.llm.neighborhoods import build_neighborhoods, verified_components
from panelcast.llm.texts import (
    as_bytes,
    sizes_to_offsets,
    to_struct_array,
    split_words,
    make_text_udf,
)
from panelcast.operators.ordering import allow_skew_join
from panelcast.sources.sinks import materialize

_SIGNATURE_SCHEMA = "n_shingles bigint, set_digest binary, half_keys array<bigint>"
# Up to this many sets, intersecting them directly is faster than counting shared shingles first.
_FEW_SETS = 6


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds the 64-bit hashes of
    its distinct n-grams of ``shingle_words`` words; a shorter document has one shingle of all its words. Two
    documents are linked if the Jaccard similarity of their sets is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 24
    hashes_per_half: int = 4
    block_rows: int = 256
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity collide (share at least two half keys)."""
        prob = similarity**self.hashes_per_half
        return (
            1
            - (1 - prob) ** self.half_keys
            - self.half_keys * prob * (1 - prob) ** (self.half_keys - 1)
        )

    def may_link[T: (np.ndarray, Column)](self, max_intersection: T, min_union: T) -> T:
        """Check whether these size bounds can meet the threshold, with half a shingle of tolerance for rounding."""
        return max_intersection + 0.5 >= self.threshold * min_union

    def shingle_sets(self, texts: pa.LargeBinaryArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        # Zero-pad each text so that short texts still produce one full-width shingle.
        width = self.shingle_words
        padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = _combine_hashes(
                shingles, padded[offset : offset + len(shingles)]
            )
        sets = []
        for row, (low, high) in enumerate(pairwise(words.offsets.tolist())):
            start = low + row * width
            sorted_hashes = np.sort(
                shingles[
                    start : start + max(high - low - width + 1, min(high - low, 1))
                ]
            )
            sets.append(
                np.append(
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )
        return sets

    def signatures(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit shingle set digest and half keys."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        shingles = (np.concatenate(sets) >> np.uint64(32)).astype(
            np.uint32
        ) | np.uint32(1)
        shape = (self.half_keys, self.hashes_per_half)
        factors = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)
        keys = np.tile(
            np.arange(self.half_keys, dtype=np.uint64) << np.uint64(32), (len(sets), 1)
        )
        for column in factors.T:
            minhashes = np.stack(
                [np.minimum.reduceat(shingles * factor, starts) for factor in column],
                axis=1,
            )
            keys[sizes > 0] = _combine_hashes(keys[sizes > 0], minhashes)
        half_keys = pa.FixedSizeListArray.from_arrays(
            keys.view(np.int64).ravel(), self.half_keys
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets], pa.binary()
        )
        return to_struct_array(
            n_shingles=sizes,
            set_digest=digests,
            half_keys=half_keys.cast(pa.list_(pa.int64())),
        )


def near_duplicate_groups(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` per document.

    Every link is verified on the full shingle sets. With the default settings, the false negative rate is
    1 in 18,000 at the threshold and 1 in three billion at a similarity of 0.9. Identical sets are merged first,
    and bucket sizes are not capped.

    Texts that are null or contain no words are never linked. Rows sharing an id are deduplicated to the text
    with the smallest hash. Rows with a null id are never linked: each distinct text yields one kept row
    with a null component. Empty input yields empty output, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, settings).selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`near_duplicate_groups` keeps."""
    version_col = unique_column_name(docs, "version")
    kept_col = unique_column_name(docs, "kept")
    keep_flags = _assign_duplicate_groups(docs, settings).selectExpr(
        "id AS doc_id", f"version AS {version_col}", f"kept AS {kept_col}"
    )
    flagged_docs = _deduplicate_versions(docs, version_col).join(
        keep_flags, ["doc_id", version_col], "left"
    )
    return flagged_docs.filter(F.col(kept_col) | F.isnull("doc_id")).select(
        all_columns(docs)
    )


def possible_partners(members: DataFrame, settings: MinHash) -> DataFrame:
    """Return the ``id`` of every document that could link to another component.

    ``members`` must have a unique ``id``, plus ``component`` and ``text``. The intersection of a cross-component
    pair can only contain shingles that occur in multiple components, while its union also contains all other
    shingles of both documents. The cost is linear in the number of shingles.
    """

    def compute_shingles(texts: pa.LargeBinaryArray) -> pa.ListArray:
        return pa.array(
            [hashes.view(np.int64) for hashes in settings.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    sets = materialize(
        members.select(
            "id",
            "component",
            make_text_udf(compute_shingles, "array<bigint>")("text").alias("set"),
        )
    )
    shingles = sets.select(
        "id",
        "component",
        F.size("set").alias("size"),
        F.explode("set").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared = shingles.join(
        allow_skew_join(shingle_flags.filter("is_shared").select("shingle")),
        "shingle",
        "semi",
    )
    shared_counts = shared.groupBy("id", "size").agg(F.count("*").alias("n_shared"))
    size, n_shared = F.col("size"), F.col("n_shared")
    candidates = materialize(shared_counts.filter(settings.may_link(n_shared, size)))
    (min_unshared,) = candidates.agg(F.min(size - n_shared)).first()
    return candidates.filter(
        settings.may_link(n_shared, size + (min_unshared or 0))
    ).select("id")


def _assign_duplicate_groups(docs: DataFrame, settings: MinHash) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = with_struct_fields(
        texts,
        make_text_udf(settings.signatures, _SIGNATURE_SCHEMA)("text"),
        _SIGNATURE_SCHEMA,
    )
    signatures = (
        signatures.withColumn("version", F.xxhash64("text"))
        .drop("text")
        .withColumnRenamed("doc_id", "id")
    )
    unique_docs = materialize(deduplicate_by_id(signatures))
    can_link = F.isnotnull("id") & (F.col("n_shingles") > 0)
    min_id_doc = F.min_by(F.struct("id", "version", "half_keys"), "id").alias("least")
    unique_sets = materialize(
        unique_docs.filter(can_link)
        .groupBy("set_digest")
        .agg(min_id_doc)
        .select("set_digest", "least.*")
    )

    # Join texts back for candidates only; storing every shingle set would take more space than the corpus.
    members = (
        build_neighborhoods(_assign_lsh_buckets(unique_sets))
        .drop("buckets")
        .join(unique_sets.drop("set_digest"), "id")
    )
    versions = _deduplicate_versions(texts, "version").withColumnRenamed("doc_id", "id")
    members = members.join(versions, ["id", "version"]).withColumn(
        "n_bytes", F.octet_length("text")
    )
    verifier_factory = partial(_JaccardVerifier, settings)
    prefilter = partial(possible_partners, settings=settings)
    components = verified_components(
        members, verifier_factory, settings.block_rows, prefilter
    )

    set_components = unique_sets.join(components, "id", "left").selectExpr(
        "set_digest", "coalesce(component, id) AS component"
    )
    component = F.when(can_link, F.col("component")).otherwise(F.col("id"))
    return unique_docs.join(set_components, "set_digest", "left").select(
        "id",
        "version",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _deduplicate_versions(docs: DataFrame, version_col: str) -> DataFrame:
    """Deduplicate by id and text hash, starting map-side. A later join on those keys needs no second shuffle."""
    return docs.withColumn(version_col, F.xxhash64("text")).dropDuplicates(
        ["doc_id", version_col]
    )


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return each document's ``bucket`` in every LSH table where it could collide with another document.

    Half keys unique to one document cannot produce a collision, so they are dropped before pairing. For a
    document with no similar documents, this drops every half key.
    """
    half_keys = signatures.select("id", F.explode("half_keys").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    return (
        half_keys.join(allow_skew_join(shared_keys), "half", "semi")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("half")).alias("halves"))
        .select("id", "halves", F.posexplode("halves").alias("place", "second"))
        .select(
            "id",
            "second",
            F.explode(F.slice("halves", 1, F.col("place"))).alias("first"),
        )
        .select("id", F.xxhash64("first", "second").alias("bucket"))
    )


class _JaccardVerifier:
    def __init__(self, settings: MinHash, tile: pa.Table):
        self._settings = settings
        self._threshold = Fraction(str(settings.threshold))
        self._keys = (
            tile["half_keys"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        self._sets = settings.shingle_sets(as_bytes(tile["text"].combine_chunks()))
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._n_shared = (
            _count_shared(self._sets) if len(tile) > _FEW_SETS else self._sizes
        )

    def candidates(self, row: int) -> np.ndarray:
        max_intersection = np.minimum(self._n_shared, self._n_shared[row])
        may_link = self._settings.may_link(
            max_intersection, self._sizes + self._sizes[row] - max_intersection
        )
        return may_link & ((self._keys == self._keys[row]).sum(axis=1) >= 2)

    def confirms(self, row: int, other_row: int) -> bool:
        left = self._sets[row]
        right = self._sets[other_row]
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            overlap * self._threshold.denominator
            >= (len(left) + len(right) - overlap) * self._threshold.numerator
        )


def _count_shared(sets: list[np.ndarray]) -> np.ndarray:
    """Count the elements of each set that also occur in another set."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    shared_positions = order[
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    ]
    set_indices = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingle_set) for shingle_set in sets]
    )
    return np.bincount(set_indices[shared_positions], minlength=len(sets))


def _combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix values into order-sensitive 64-bit hashes. The multiplier is 2**64 divided by the golden ratio."""
    state = (state + values) * np.uint64(0x9E3779B97F4A7C15)
    return state ^ (state >> np.uint64(29))
