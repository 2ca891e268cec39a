"""Document-level features for the quality ranker: character classes, word lengths and repetition."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.texts import split_words, unpack_binary

_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_SHORT_WORD, _LONG_WORD = 3, 20


def text_features(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return a feature matrix with one row per text. Empty texts produce all zeros."""
    return np.column_stack([*_character_features(texts), *_word_features(texts)])


def _character_features(texts: pa.LargeBinaryArray) -> list[np.ndarray]:
    """Compute the fraction of bytes in each character class, the byte entropy and the log byte length."""
    data, offsets = unpack_binary(texts)
    sizes = np.diff(offsets)
    counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    totals = np.maximum(sizes, 1)
    entropy = (
        np.log(totals) - (counts * np.log(np.maximum(counts, 1))).sum(axis=1) / totals
    )
    return [
        *(
            counts[:, list(chars)].sum(axis=1) / totals
            for chars in _BYTE_KINDS.values()
        ),
        entropy,
        np.log1p(sizes),
    ]


def _word_features(texts: pa.LargeBinaryArray) -> list[np.ndarray]:
    """Compute mean word length and the rates of short words, long words, adjacent repeats and duplicate n-grams."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]

    def mean_by_text(
        values: np.ndarray, group_idx: np.ndarray = text_idx
    ) -> np.ndarray:
        return np.bincount(group_idx, values, len(texts)) / np.maximum(n_words, 1)

    is_same_text = text_idx[1:] == text_idx[:-1]
    features = [
        mean_by_text(np.minimum(lengths, _LONG_WORD)),
        mean_by_text(lengths <= _SHORT_WORD),
        mean_by_text(lengths > _LONG_WORD),
        mean_by_text(
            is_same_text & (words.codes[1:] == words.codes[:-1]), text_idx[1:]
        ),
    ]
    # Hash 1- to 3-grams and put the text index in the high bits, so one sort makes each text's duplicates adjacent.
    text_bits = np.uint64(len(texts).bit_length())
    hashes = np.zeros(len(text_idx) + 1, np.uint64)
    for offset in range(3):
        hashes = (hashes[:-1] + words.codes[offset:].astype(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        is_within_text = text_idx[: len(hashes)] == text_idx[offset:]
        ngram_text_idx = text_idx[offset:][is_within_text]
        keys = np.sort(
            ngram_text_idx.astype(np.uint64) << (np.uint64(64) - text_bits)
            | hashes[is_within_text] >> text_bits
        )
        features.append(mean_by_text(keys[1:] == keys[:-1], ngram_text_idx[1:]))
    return features
