"""Test the suffix automaton against substring search, and the license scanner against SQL and known examples."""

from os.path import commonprefix

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import jobs, jobs_sql
from panelcast.llm.license_templates import NOTICES
from panelcast.llm.licenses import LicenseScanner, with_license_spans
from panelcast.llm.suffix_automaton import SuffixAutomaton
from panelcast.llm.texts import as_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_texts,
    create_texts_df,
    with_extra_columns,
    write_texts,
)
from tests.support import assert_same_rows

MIT = max((wording for label, wording in NOTICES if label == "mit"), key=len)
tokens = st.lists(st.integers(0, 2), max_size=12)


def scan_license_spans(
    *texts: str, scanner: LicenseScanner = LicenseScanner()
) -> list[list[tuple]]:
    spans_per_text = (
        scanner.scan(as_bytes(pa.array(texts))).field("license_spans").to_pylist()
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


@given(st.lists(tokens, max_size=4), tokens)
def test_automaton_finds_longest_match_at_each_position(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        matches = [
            (
                len(commonprefix([text[:end][::-1], sequence[:stop][::-1]])),
                sequence_id,
                stop,
            )
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
        ]
        assert length == max((match_length for match_length, *_ in matches), default=0)
        assert sorted(automaton.occurrences(state, length, 1)) == sorted(
            match for match in matches if match[0]
        )


def test_base_phrases_match_reference_sql(spark, sample_dir, tmp_path):
    phrase_texts = [
        "CC-BY cc_by, cc\nby; ccby cc byé",
        "ends with cc",
        "by is the next text",
        "All Rights Reserved" * 3,
        "all all rights reserved general public general public license cc cc by by",
        generate_text(1, 400_000) + " GENERAL PUBLIC LICENSE",
        *(wording for _, wording in NOTICES),
    ]
    data_dir = write_texts(
        tmp_path,
        [
            *EDGE_CASE_TEXTS,
            *phrase_texts,
            *phrase_texts[:2],
            *read_texts(sample_dir).values(),
        ],
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs_sql.BASE_PHRASE_POSITIONS_SQL).to_arrow_table()
    result = jobs.license_scan(spark, data_dir).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    for row in result.to_pylist():
        assert set(filter(None, row["base_labels"].split(","))) <= set(
            row["labels"].split(",")
        )
        assert 0.5 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


@pytest.mark.parametrize("label, wording", NOTICES, ids=[label for label, _ in NOTICES])
def test_detects_embedded_notice_with_full_coverage(label, wording):
    (spans,) = scan_license_spans(
        f"{generate_text(1, 50)}\n{wording.upper()}\n{generate_text(2, 50)}"
    )
    notices = [
        (span_label, start, coverage)
        for span_label, is_phrase, start, _, coverage in spans
        if not is_phrase
    ]
    assert notices[0] == (label, 50, 1.0) and {
        span_label for span_label, *_ in notices
    } == {label}


def test_chains_matches_across_edits_and_separates_repeated_notices():
    edited = MIT.replace("free of charge", "for nothing at all").replace(
        "sublicense,", ""
    )
    ((first, second),) = scan_license_spans(f"{edited} {MIT}")
    assert first == ("mit", False, 0, 87, pytest.approx(83 / 87))
    assert second == ("mit", False, 87, 174, 1.0)


def test_ignores_out_of_order_or_distant_fragments():
    words = MIT.split()
    fragments = [" ".join(words[start : start + 29]) for start in (0, 29, 58)]
    assert scan_license_spans(
        " ".join(reversed(fragments)),
        f" {generate_text(3, 40)} ".join(fragments),
        "the MIT campus",
    ) == [[], [], []]


def test_custom_phrases_allow_overlapping_matches():
    scanner = LicenseScanner([("echo", "no no")], [])
    assert scan_license_spans("no no no", scanner=scanner) == [
        [("echo", True, 0, 2, 1.0), ("echo", True, 1, 3, 1.0)]
    ]
    with pytest.raises(ValueError, match="two words"):
        LicenseScanner([("short", "MIT")])


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    row = with_license_spans(
        with_extra_columns(create_texts_df(spark, ["so cc by"]), "n_words")
    ).first()
    assert (row.n_words, row.license_spans, row["a.b"]) == (
        3,
        [("cc-by", True, 1, 3, 1.0)],
        "clutter",
    )
