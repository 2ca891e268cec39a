"""Detect license notices in text, including reflowed, truncated or filled-in variants."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.corpus import with_struct_fields
from panelcast.llm.license_templates import BASE_PHRASES, NOTICES
from panelcast.llm.suffix_automaton import SuffixAutomaton
from panelcast.llm.texts import as_bytes, to_struct_array, split_words, make_text_udf

# Words consist of letters, digits and any non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SCAN_RESULT_SCHEMA = (
    "n_words bigint, license_spans "
    "array<struct<label: string, is_phrase: boolean, start_word: bigint, end_word: bigint, coverage: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_phrase": pa.bool_(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "coverage": pa.float64(),
    }
)


class _Match(NamedTuple):
    """A word range ``[start, end)`` of a text that matches ``covered`` template words, ending at ``template_end``."""

    start: int
    end: int
    template_end: int
    covered: int


class LicenseScanner:
    """Match texts against all license templates using a single word-level suffix automaton.

    A *phrase* is reported wherever all its words occur consecutively. For a *notice*, matches of at least
    ``min_match`` words are chained as long as they advance in both the text and the template and skip at most
    ``max_gap`` words in either. A chain is reported if it covers at least ``min_coverage`` of the template.
    Notices shorter than ``2 * min_match`` words must match in full.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
        notices: Sequence[tuple[str, str]] = NOTICES,
        min_match: int = 4,
        max_gap: int = 12,
        min_coverage: float = 0.5,
    ):
        templates = [*phrases, *notices]
        words = split_words(
            as_bytes(pa.array([text for _, text in templates], pa.string())),
            _SEPARATORS,
        )
        sequences = [words.codes[start:end] for start, end in pairwise(words.offsets)]
        if any(len(sequence) < 2 for sequence in sequences):
            raise ValueError("A license template needs at least two words.")
        self._labels = [label for label, _ in templates]
        self._n_phrases = len(phrases)
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._sizes = [len(sequence) for sequence in sequences]
        self._least_match = [
            size if template_idx < len(phrases) or size < 2 * min_match else min_match
            for template_idx, size in enumerate(self._sizes)
        ]
        self._vocabulary = words.vocabulary
        self._word_pairs = np.concatenate(
            [[-1], *(self._pair(seq[:-1], seq[1:]) for seq in sequences)]
        )
        self._automaton = SuffixAutomaton(sequence.tolist() for sequence in sequences)

    def scan(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return each text's word count and license spans, with spans sorted by start position."""
        words = split_words(texts, _SEPARATORS)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        matches: dict[tuple[int, int], list[_Match]] = defaultdict(list)
        for row, start, end in self._promising_runs(tokens, words.offsets):
            for template_idx, match in self._long_matches(
                tokens[start:end].tolist(), start - int(words.offsets[row])
            ):
                matches[row, template_idx].append(match)
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, template_idx), template_matches in matches.items():
            is_phrase = template_idx < self._n_phrases
            for chain in (
                template_matches if is_phrase else self._chain(template_matches)
            ):
                coverage = chain.covered / self._sizes[template_idx]
                if coverage >= self._min_coverage:
                    spans[row].append(
                        (
                            self._labels[template_idx],
                            is_phrase,
                            chain.start,
                            chain.end,
                            coverage,
                        )
                    )
        sorted_spans = pa.array(
            [sorted(group, key=lambda span: span[2:4]) for group in spans],
            pa.list_(_SPAN_TYPE),
        )
        return to_struct_array(
            n_words=np.diff(words.offsets), license_spans=sorted_spans
        )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def _promising_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index, start and end of each token run whose bigrams all occur in the templates.

        Matches outside these runs are at most one word long, so the automaton can skip nearly all ordinary prose.
        """
        in_vocab = tokens >= 0
        positions = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        extends_run = np.zeros(len(tokens) + 1, bool)
        extends_run[positions + 1] = np.isin(
            self._pair(tokens[positions], tokens[positions + 1]), self._word_pairs
        )
        extends_run[offsets] = False
        starts, inclusive_ends = np.flatnonzero(np.diff(extends_run)).reshape(-1, 2).T
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return zip(
            text_indices.tolist(),
            starts.tolist(),
            (inclusive_ends + 1).tolist(),
            strict=True,
        )

    def _long_matches(
        self, tokens: list[int], word_offset: int
    ) -> Iterator[tuple[int, _Match]]:
        """Return the maximal matches in a run that meet their template's minimum match length."""
        maximal: dict[tuple[int, int, int], _Match] = {}
        for end, (length, state) in enumerate(
            self._automaton.matching_statistics(tokens), word_offset + 1
        ):
            for size, template_idx, template_end in self._automaton.occurrences(
                state, length, 2
            ):
                if size >= self._least_match[template_idx]:
                    maximal[template_idx, end - size, template_end - size] = _Match(
                        end - size, end, template_end, size
                    )
        return (
            (template_idx, match) for (template_idx, _, _), match in maximal.items()
        )

    def _chain(self, matches: list[_Match]) -> list[_Match]:
        """Append each match of a template to the best chain it extends, resolving overlaps by highest coverage."""
        chains: list[_Match] = []
        active_chains: list[_Match] = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                gain = min(
                    match.covered,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                template_gap = match.template_end - match.covered - chain.template_end
                if (
                    gain > 0
                    and template_gap <= self._max_gap
                    and chain.covered + gain > best.covered
                ):
                    best = match._replace(
                        start=chain.start, covered=chain.covered + gain
                    )
            active_chains.append(best)
            while (
                chains
                and chains[-1].end > best.start
                and chains[-1].covered < best.covered
            ):
                chains.pop()
            if not chains or chains[-1].end <= best.start:
                chains.append(best)
        return chains


def with_license_spans(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``license_spans`` by scanning each full text once, without a shuffle.

    Each span has a ``label``, ``is_phrase``, ``start_word`` and ``end_word`` (zero-based, end-exclusive)
    and the ``coverage`` of its template. Matching ignores ASCII case, punctuation and line breaks. Null
    and empty texts have no spans. Duplicate rows are scanned independently, empty input yields empty output,
    and existing columns with either output name are overwritten.
    """
    return with_struct_fields(
        docs,
        make_text_udf((scanner or LicenseScanner()).scan, _SCAN_RESULT_SCHEMA)(
            text_col
        ),
        _SCAN_RESULT_SCHEMA,
    )
