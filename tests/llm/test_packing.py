"""Tests for best-fit packing against a reference implementation, and for packed sequences against source documents."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.encoding import tokenizer_path
from panelcast.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from panelcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    reference_token_ids,
    generate_text,
    read_texts,
    with_extra_columns,
    write_texts,
)


def assert_gapless(pieces: list, capacity: int) -> int:
    """Assert that pieces fill each sequence from offset 0 without gaps or overflow; return the sequence count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_places_each_item_in_fullest_open_bin_that_fits(lengths, max_open_bins):
    packer, free_capacities, used_by_bin = (
        BestFitPacker(20, max_open_bins),
        [],
        Counter(),
    )
    for length in lengths:
        free = min((free for free in free_capacities if free >= length), default=20)
        if free < 20:
            free_capacities.remove(free)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        free_capacities += [free - length] * (free > length)
        bin_id, offset = packer.place(length)
        assert offset == 20 - free == used_by_bin[bin_id]
        assert packer.n_open == len(free_capacities) <= max_open_bins
        used_by_bin[bin_id] += length


def test_item_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="21 tokens"):
        BestFitPacker(20, 2).place(21)


def test_splits_only_oversized_documents_and_packs_tightly(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        generate_text(0, 20_000),
        *read_texts(sample_dir).values(),
    ]
    pieces = jobs.packed_sequences(spark, write_texts(tmp_path, texts)).collect()
    expected = [
        (
            doc_id,
            piece_index,
            4096 * piece_index,
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        )
        for doc_id, text in enumerate(texts)
        for piece_index, ids in enumerate(
            batched([*reference_token_ids(text), 1], 4096)
        )
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        assert_gapless(pieces, 4096)
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )


def test_sequences_contain_all_documents_including_duplicates(spark):
    rows = [
        (None, None),
        (None, "no id"),
        *[(7, "the same row")] * 3,
        *((n, generate_text(n, n)) for n in range(10, 20)),
    ]
    docs = with_extra_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"),
        "length",
        "ids",
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path("word_bpe_49k.json"), capacity=100, end_id=1
    )
    actual = Counter(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(pack_pieces(pieces, 100, len(rows))).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 100], strict=True
        )
    )
    assert actual == Counter(
        (doc_id, pack_token_ids([*reference_token_ids(text), 1]))
        for doc_id, text in rows
    )


def test_skewed_duplicate_pieces_are_balanced_across_shards(spark):
    pieces = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 17, 1 + pmod(hash(id), 60)) AS length", "map(1, 2) AS tags"
    )
    packed = pack_pieces(
        with_extra_columns(pieces, "offset"), 100, expected_pieces=9000, open_bins=400
    ).collect()
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in packed)
    assert (
        shard_sizes.total() == 9000
        and len(shard_sizes) == 6
        and max(shard_sizes.values()) < 1800
    )
    assert (
        assert_gapless(packed, 100) < 1.02 * sum(piece.length for piece in packed) / 100
    )
    assert {piece.ticket for piece in packed} == {"clutter"}
