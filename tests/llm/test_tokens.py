"""Tests for token IDs, counts and token files against the tokenizer library's output on unsplit texts."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from panelcast.llm import encoding, jobs
from panelcast.llm.encoding import Encoder, tokenizer_path
from panelcast.llm.texts import as_bytes
from panelcast.llm.token_counts import with_token_counts
from panelcast.llm.token_files import TokenFile, read_token_documents, write_token_files
from panelcast.sources.folders import find_latest_edition
from panelcast.sources.tables import create_local_dataframe
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    reference_token_ids,
    generate_text,
    read_texts,
    create_texts_df,
    with_extra_columns,
    write_texts,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0 　aAsé▁1.,'<|>İΣ̸́語",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    batch = as_bytes(pa.array(texts))
    ids, offsets = encoder.documents(batch, end_id=7)
    assert encoder.lengths(batch).tolist() == (np.diff(offsets) - 1).tolist()
    assert set(ids[offsets[1:] - 1]) == {7}
    return [doc_tokens[:-1].tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[WORDS, BYTES, PIECES])
def named_encoder(request) -> tuple[str, Encoder]:
    """Return the tokenizer name and an encoder whose batch size is small enough that most texts span batches."""
    path = Path(tokenizer_path(request.param))
    return request.param, Encoder(path.read_bytes(), path.suffix, batch_bytes=23)


@settings(deadline=None, max_examples=500)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_text_splitting_preserves_token_ids(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_text_splitting_preserves_token_ids_across_unicode_ranges(named_encoder):
    name, encoder = named_encoder
    texts = [
        "ab{0}, {0}  {0}{0}'s {0}a\n{0}".format(chr(code))
        for code in [*range(0x900), *range(0x1680, 0x3010)]
    ]
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_long_text_is_split_before_tokenization(named_encoder, monkeypatch):
    name, encoder = named_encoder
    text = generate_text(4, 2000, "de")
    seen_fragments = []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda fragments: seen_fragments.extend(fragments)
        or original_encode(fragments),
    )
    assert encode_to_lists(encoder, [text]) == [reference_token_ids(text, name)]
    assert max(map(len, seen_fragments)) < 100


def test_full_fragment_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_FRAGMENTS", 100)
    encoder = Encoder(
        Path(tokenizer_path(WORDS)).read_bytes(), ".json", batch_bytes=100
    )
    assert encode_to_lists(encoder, [generate_text(1, 3000)]) == [
        reference_token_ids(generate_text(1, 3000))
    ]
    assert len(encoder._known) <= 100


def test_text_is_not_split_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "Hello, world.\nIt's me"
    assert encode_to_lists(Encoder(tokenizer.to_str().encode(), ".json"), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_invalid_utf8_decodes_to_replacement_characters(named_encoder):
    name, encoder = named_encoder
    # Synthetic, deliberately malformed UTF-8.
    invalid_utf8 = b"caf\xc3 au\xa9, lait\xff. \xe2\x80 x"
    assert encode_to_lists(encoder, [invalid_utf8]) == [
        reference_token_ids(invalid_utf8.decode(errors="replace"), name)
    ]


def test_token_counts_for_edge_case_long_and_duplicate_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1024,
        " a" * 1025,
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 400) * 1000,
    ]
    counts = [len(reference_token_ids(text, BYTES)) for text in texts]
    expected = [
        (n, len((text or "").encode()), counts[n], counts[n] > 1024)
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(jobs.token_counts(spark, write_texts(tmp_path, texts)).collect())
        == expected
    )


def test_sentencepiece_token_counts_preserve_other_columns(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    docs = with_extra_columns(create_texts_df(spark, EDGE_CASE_TEXTS), "n_tokens")
    rows = with_token_counts(docs, path).orderBy("doc_id").collect()
    model = SentencePieceProcessor(model_file=path)
    assert [(row.n_tokens, row.version) for row in rows] == [
        (len(model.encode(t or "")), "clutter") for t in EDGE_CASE_TEXTS
    ]


def test_sample_round_trips_through_token_files(spark, sample_dir):
    documents = {
        doc_id: [*reference_token_ids(text), 2]
        for doc_id, text in sorted(read_texts(sample_dir).items())
    }
    starts = accumulate(map(len, documents.values()), initial=0)
    expected = [
        (n, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (n, ids), start in zip(documents.items(), starts)
    ]
    assert sorted(jobs.token_files(spark, sample_dir).collect()) == expected


def test_second_export_to_same_directory_keeps_first_readable(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    first_export = jobs.token_files(
        spark, write_texts(tmp_path, ["one", "two"]), output_dir
    )
    jobs.token_files(spark, write_texts(tmp_path, ["three"]), output_dir)
    latest_rows = read_token_documents(
        spark, find_latest_edition(spark, output_dir)
    ).collect()
    assert [row.ids for row in latest_rows] == [
        pack_token_ids([*reference_token_ids("three"), 2])
    ]
    assert sorted(row.doc_id for row in first_export.collect()) == [0, 1]


def test_edge_case_rows_round_trip_in_order_across_multiple_files(spark, tmp_path):
    # The end-of-document token ID also occurs within the tokens of "a#b ## c".
    texts = [
        *EDGE_CASE_TEXTS,
        "a#b ## c",
        *(generate_text(n, 5 * n) for n in range(40)),
    ]
    rows = [
        (-(2**62), "first"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    docs = with_extra_columns(
        create_local_dataframe(spark, reversed(rows), "doc_id bigint, text string"),
        "ids",
        "start",
    )
    output_dir = str(tmp_path / "with space")
    with support.settings(spark, MANY_PARTITIONS_CONF):
        manifest = write_token_files(
            docs,
            output_dir,
            tokenizer_path(WORDS),
            2,
            sequence_length=16,
            file_tokens=500,
        )
    assert manifest.count() > 8
    actual = read_token_documents(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (n, pack_token_ids([*reference_token_ids(text), 2])) for n, text in rows
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, output_dir, tokenizer_path(WORDS), 2)


def test_token_file_supports_zero_copy_random_access(spark, tmp_path):
    texts = [generate_text(n, 30) for n in range(5)]
    write_token_files(
        create_texts_df(spark, texts),
        str(tmp_path),
        tokenizer_path(WORDS),
        70_000,
        sequence_length=64,
    )
    (path,) = tmp_path.glob("*.arrows")
    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(path)
    second, last = token_file[1], token_file[-1]
    assert pa.total_allocated_bytes() <= allocated_before

    ids = [token for text in texts for token in (*reference_token_ids(text), 70_000)]
    padding = 64 * len(token_file) - len(ids)
    assert second["input_ids"].to_numpy().tolist() == ids[64:128]
    assert (
        last["attention_mask"].to_pylist()
        == [True] * (64 - padding) + [False] * padding
    )
    assert [
        doc_id for sequence in token_file for doc_id in sequence["doc_ids"].to_pylist()
    ] == [0, 1, 2, 3, 4]
