"""Tokenize texts with a pretrained tokenizer, in fixed-size byte batches.

Tokenizers that pre-tokenize into words never merge across a word boundary. Texts are split into fragments
at these *safe boundaries*, which allows a batch to end inside a long text and lets a worker tokenize each
distinct fragment once instead of once per occurrence. The token ids are identical to those produced by
encoding the whole text.
"""

import gc
import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm.texts import (
    BATCH_BYTES,
    limit_arrow_batch_bytes,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)

# Per-worker token id cache limits: maximum entries and maximum bytes per fragment (about 45 MB in total).
_REMEMBERED_FRAGMENTS = 350_000
_REMEMBERED_BYTES = 24
_FRAGMENTS_PER_CALL = 256
# Classes of the character preceding a position. Each byte maps to the minimum class needed to split before it.
_MAYBE_SPACE, _NO_SPACE, _LETTER, _NEVER = range(4)
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
# SentencePiece's whitespace marker.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Synthetic text covering every boundary type, used to check that a tokenizer splits at the same positions.
_PROBE_TEXT = (
    "It's a test,  isn't it?\n\nCafé-au-lait (x_1=20%).\r\n\tEnd: 日本語 a.b/c 3 42 !\n"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get the worker's cached encoder."""
    limit_arrow_batch_bytes(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_bytes()}
    )
    suffix = Path(path).suffix

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the fragment cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            # Closures from earlier jobs may still hold their encoders in reference cycles.
            gc.collect()
            state["encoder"] = Encoder(state["definition"], suffix)
        return state["encoder"]

    return get_encoder


class Encoder:
    """Text encoder backed by a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    No special tokens are added, and there is no padding or truncation. Special tokens in the input get the
    library's default handling. Invalid UTF-8 is decoded as U+FFFD. Texts are encoded unsplit if the tokenizer
    does not itself split at the safe boundaries.
    """

    def __init__(self, definition: bytes, suffix: str, batch_bytes: int = BATCH_BYTES):
        self._batch_bytes = batch_bytes
        self._known: dict[bytes, bytes] = {}
        self._endings = _character_endings()
        self._needs = np.full(256, _NEVER, np.uint8)
        self._adds_space = False
        if suffix == ".model":
            model = SentencePieceProcessor(model_proto=definition)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self.vocabulary_size = model.vocab_size()
            self._allow_cuts_at_spaces(model)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._allow_cuts(tokenizer)
        self._encode = _FragmentEncoder(
            tokenizer, is_cut=(self._needs != _NEVER).any()
        ).encode

    def lengths(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return the token count of each text without materializing its full token sequence."""
        token_counts = np.zeros(len(texts), np.int64)
        for text_indices, dict_indices, token_ids in self._batches(texts):
            np.add.at(
                token_counts,
                text_indices,
                (np.diff(unpack_binary(token_ids)[1]) // 4)[dict_indices],
            )
        return token_counts

    def documents(
        self, texts: pa.LargeBinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the text offsets."""
        token_counts = np.zeros(len(texts), np.int64)
        chunks = [np.empty(0, np.uint8)]
        for text_indices, dict_indices, token_ids in self._batches(texts):
            data, offsets = unpack_binary(token_ids.take(dict_indices))
            np.add.at(token_counts, text_indices, np.diff(offsets) // 4)
            chunks.append(data)
        return np.insert(
            np.concatenate(chunks).view("<u4"), np.cumsum(token_counts), end_id
        ), sizes_to_offsets(token_counts + 1)

    def _batches(
        self, texts: pa.LargeBinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]]:
        """Yield, per batch, each fragment's text index and dictionary index, and each dictionary entry's token ids."""
        data, offsets = unpack_binary(texts)
        if self._adds_space:
            sizes = np.diff(offsets)
            data = np.insert(data, offsets[:-1][sizes > 0], ord(" "))
            offsets = sizes_to_offsets(sizes + (sizes > 0))
        last_boundary = 0
        for start in range(0, len(data) + 1, self._batch_bytes):
            end = min(start + self._batch_bytes, len(data) + 1)
            is_boundary = np.zeros(end - start, bool)
            is_boundary[self._safe_cuts(data, start, end) - start] = True
            is_boundary[
                offsets[(offsets >= max(start, 1)) & (offsets < end)] - start
            ] = True
            boundaries = np.append(last_boundary, start + np.flatnonzero(is_boundary))
            last_boundary = boundaries[-1]
            fragments = pack_binary(data, boundaries).dictionary_encode()
            text_indices = np.repeat(
                np.arange(len(texts)),
                np.diff(np.searchsorted(boundaries[:-1], offsets)),
            )
            yield text_indices, fragments.indices.to_numpy(), self._ids_of(
                fragments.dictionary
            )

    def _safe_cuts(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the byte positions in ``[start, end)`` where whitespace or punctuation ends a word."""
        required_classes = np.frombuffer(
            data[start:end].tobytes().translate(self._needs.tobytes()), np.uint8
        )
        positions = start + np.flatnonzero(required_classes != _NEVER)
        positions = positions[np.searchsorted(positions, 2) :]
        preceding_bytes = (
            data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
        )
        return positions[
            self._endings[preceding_bytes] >= required_classes[positions - start]
        ]

    def _ids_of(self, distinct_fragments: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each fragment's token ids as little-endian 32-bit integers, tokenizing only cache misses."""
        fragments = distinct_fragments.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, fragments))
        cache_misses = [
            index for index, token_ids in enumerate(results) if token_ids is None
        ]
        if len(self._known) + len(cache_misses) > _REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        for indices in batched(cache_misses, _FRAGMENTS_PER_CALL):
            encoded = self._encode(
                [fragments[index].decode(errors="replace") for index in indices]
            )
            packed = pack_binary(
                np.fromiter(chain.from_iterable(encoded), "<u4"),
                sizes_to_offsets(list(map(len, encoded))),
            )
            for index, token_ids in zip(
                indices, packed.to_numpy(zero_copy_only=False), strict=True
            ):
                results[index] = token_ids
                if len(fragments[index]) <= _REMEMBERED_BYTES:
                    self._known[fragments[index]] = token_ids
        return pa.array(results, pa.large_binary())

    def _allow_cuts(self, tokenizer: Tokenizer) -> None:
        """Enable splitting at safe boundaries if the tokenizer splits there too, but never inside an added token."""
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or any(
            token.rstrip or token.single_word for token in added_tokens
        ):
            return
        self._needs[list(b" \t\n\r")] = _NO_SPACE
        self._needs[list(string.punctuation.encode())] = _LETTER
        for token in added_tokens:
            self._needs[list(token.content.encode()[1:])] = _NEVER
        if _pre_tokenize(tokenizer, _PROBE_TEXT) != [
            word
            for part in self._cut(_PROBE_TEXT)
            for word in _pre_tokenize(tokenizer, part)
        ]:
            self._needs[:] = _NEVER

    def _allow_cuts_at_spaces(self, model: SentencePieceProcessor) -> None:
        """Enable splitting before runs of spaces if the model is BPE and no piece spans a word and a following space.

        SentencePiece prepends a space to every input. To compensate, each text is prefixed with a space before
        splitting, and each fragment's leading space is stripped before encoding.
        """
        vocab_ids = list(range(model.vocab_size()))
        is_bpe = all(score.is_integer() for score in model.get_score(vocab_ids))
        if not is_bpe or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK)
            for piece in model.id_to_piece(vocab_ids)
        ):
            return

        def encode_fragments(fragments: list[str]) -> list[list[int]]:
            encoded = model.encode(
                [fragment[1:] for fragment in fragments], num_threads=1
            )
            return [
                token_ids or [model.piece_to_id(_SPACE_MARK)] for token_ids in encoded
            ]

        self._needs[ord(" ")] = _NO_SPACE
        self._endings[int.from_bytes(_SPACE_MARK.encode()[-2:])] = _MAYBE_SPACE
        probe = f" {_PROBE_TEXT}end "
        if model.encode(probe) == list(
            chain.from_iterable(encode_fragments(self._cut(f" {probe}")))
        ):
            self._encode, self._adds_space = encode_fragments, True
        else:
            self._needs[:] = _NEVER

    def _cut(self, text: str) -> list[str]:
        data = np.frombuffer(text.encode(), np.uint8)
        return [
            part.tobytes().decode()
            for part in np.split(data, self._safe_cuts(data, 0, len(data)))
        ]


class _FragmentEncoder:
    """Fragment encoder with a fast path for the common case of a single plain word.

    Normalization and pre-tokenization take three quarters of the library's runtime. For Latin letters with an
    optional leading space, they reduce to a per-character mapping, so these words go directly to the tokenizer's
    model. The mapping is derived from the tokenizer and used only if it holds for probe strings of all the letters.
    """

    def __init__(self, tokenizer: Tokenizer, is_cut: bool):
        self._tokenizer = tokenizer
        self._spelling = {
            ord(letter): "".join(_pre_tokenize(tokenizer, letter))
            for letter in _PLAIN_LETTERS
        }
        self._spelling[ord(" ")] = "".join(_pre_tokenize(tokenizer, " a")).removesuffix(
            self._spelling[ord("a")]
        )
        self._is_plain = re.compile(f" ?[{_PLAIN_LETTERS}]+").fullmatch
        probes = [_PLAIN_LETTERS, f" {_PLAIN_LETTERS[::-1]}"]
        is_mapping_valid = all(
            _pre_tokenize(tokenizer, probe) == [probe.translate(self._spelling)]
            for probe in probes
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not (is_cut and is_mapping_valid) or any(
            self._is_plain(f"{content}a") for content in added_tokens
        ):
            self._is_plain = lambda fragment: False

    def encode(self, fragments: list[str]) -> list[list[int]]:
        plain_mask = list(map(self._is_plain, fragments))
        fallback_fragments = [
            fragment
            for fragment, is_plain in zip(fragments, plain_mask, strict=True)
            if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(
                fallback_fragments, add_special_tokens=False
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(fragment.translate(self._spelling))]
                if is_plain
                else next(encodings).ids
            )
            for fragment, is_plain in zip(fragments, plain_mask, strict=True)
        ]


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text into the words that the tokenizer passes to its model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return (
        [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )


def _character_endings() -> np.ndarray:
    """Build a lookup table from the last two bytes of a UTF-8 text to the class of its last character."""
    char_classes = np.full((256, 256), _NO_SPACE, np.uint8)
    for char in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        encoded = char.encode()
        suffix_index = (
            (slice(None), encoded[0]) if len(encoded) == 1 else tuple(encoded[-2:])
        )
        if char.isspace():
            char_classes[suffix_index] = _MAYBE_SPACE
        elif (
            len(encoded) <= 2
            and char.isalpha()
            and unicodedata.normalize("NFKC", char).lower().isalpha()
        ):
            char_classes[suffix_index] = _LETTER
    return char_classes.ravel()
