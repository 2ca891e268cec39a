"""Embed edit distance into Hamming distance using the random walk of Chakraborty, Goldenberg and Koucký (2016).

At each step, a walk emits the current character and then either advances or stays, based on a random bit that
depends only on that character and the step count. All texts share the same random bits. After an edit, the walks
over two texts drift randomly until they realign on the same character, and from then on emit identical output.
Texts a few edits apart therefore map to strings that differ in a small fraction of positions.

A fingerprint samples these positions, taking eight bits from each. Two walks match in contiguous ranges, so each
LSH band samples two short runs, which tolerate many more edits than the same number of scattered positions. The
runs are far enough apart that a single line shared by two texts rarely covers both.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from panelcast.llm.texts import (
    balanced_slices,
    sizes_to_offsets,
    positions_within_segments,
    unpack_binary,
)

_RANDOM_TABLE_BITS = 20
# A reservoir sample is replaced about ln(n) times over n steps; this many replacements is enough for any text.
_MOVES = 96
# Bytes of text per vectorized batch, and the number of remaining texts at which to switch to a scalar loop.
_WALK_BYTES, _FEW_TEXTS = 2 << 20, 8
# Steps between sampled positions in a run, and the minimum ratio of walk length to the gap between two runs.
_STRIDE, _GAPS = 4, 6
# Columns per strip in the edit distance check, and the limit above which a smaller limit is tried first.
_STRIP, _WIDE_LIMIT = 128, 2048


@dataclass(frozen=True)
class EditEmbedding:
    """An embedding of ``walks`` independent walks, each with ``bands_per_walk`` bands of ``band_width`` samples."""

    walks: int = 12
    bands_per_walk: int = 6
    band_width: int = 12
    seed: int = 0

    @property
    def n_bands(self) -> int:
        return self.walks * self.bands_per_walk

    def fingerprints(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return one row of bytes per text, with its bands concatenated. Empty text maps to all zeros."""
        rng = np.random.default_rng(self.seed)
        repeat_table = _build_repeat_table(rng)
        reservoir_positions = _moves(rng, self.n_bands)
        sizes = np.diff(unpack_binary(texts)[1])
        fingerprints = np.zeros((len(texts), self.n_bands * self.band_width), np.uint8)
        # Walks are vectorized across texts, so batch texts of similar length together.
        order = np.argsort(-sizes)[: np.count_nonzero(sizes)]
        for batch in balanced_slices(sizes_to_offsets(sizes[order]), _WALK_BYTES):
            characters = [
                code_points(text) for text in texts.take(order[batch]).to_pylist()
            ]
            fingerprints[order[batch]] = self._sample_walks(
                characters, repeat_table, reservoir_positions
            )
        return fingerprints

    def share_a_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            (left == right)
            .reshape(-1, self.n_bands, self.band_width)
            .all(axis=2)
            .any(axis=1)
        )

    def _sample_walks(
        self,
        texts: list[np.ndarray],
        repeat_table: np.ndarray,
        reservoir_positions: np.ndarray,
    ) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        characters = np.concatenate(texts)
        offsets = sizes_to_offsets(lengths)
        samples = []
        repeats_by_walk = _run_random_walks(
            characters, lengths, repeat_table, self.walks
        )
        for repeats, walk_reservoirs in zip(
            repeats_by_walk, np.split(reservoir_positions, self.walks), strict=True
        ):
            ends = np.cumsum(repeats, dtype=np.int64)
            bounds = np.append(0, ends[offsets[1:] - 1])
            positions = self._places(np.diff(bounds)[:, None], walk_reservoirs)
            sampled_chars = characters[
                np.searchsorted(ends, bounds[:-1, None] + positions, "right")
            ]
            samples.append(
                _multiplicative_hash(
                    _multiplicative_hash(positions, 32) + sampled_chars, 8
                ).astype(np.uint8)
            )
        return np.hstack(samples)

    def _places(
        self, n_steps: np.ndarray, reservoir_positions: np.ndarray
    ) -> np.ndarray:
        """Return the positions to sample, ordered by band, for a column vector of walk lengths.

        Each band rounds its gap down to a band-specific unit times a power of two, so walks of similar length
        share most gaps.
        """
        anchors = np.hstack(
            [
                positions[np.searchsorted(positions, n_steps) - 1]
                for positions in reservoir_positions
            ]
        )
        gap_units = self.bands_per_walk + np.arange(self.bands_per_walk)
        gaps = np.ldexp(
            gap_units, np.frexp(n_steps / (_GAPS * gap_units))[1] - 1
        ).astype(np.int64)
        gaps = np.maximum(gaps, _STRIDE * self.band_width // 2)
        run_starts = np.stack(
            [anchors, np.where(anchors >= gaps, anchors - gaps, anchors + gaps)], axis=2
        )
        sample_idx, run_idx = np.divmod(np.arange(self.band_width), 2)
        return (run_starts[:, :, run_idx] + _STRIDE * sample_idx).reshape(
            len(n_steps), -1
        ) % n_steps


def code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<u4")


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    shorter, longer = sorted(
        (
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
        ),
        key=len,
    )
    if len(longer) - len(shorter) > max_edits:
        return False
    if len(longer) <= max_edits:
        return True
    # Try a smaller limit first: cost grows with the limit, and most near duplicates of a long text are far below it.
    if max_edits > _WIDE_LIMIT and within_edit_distance(
        shorter, longer, max_edits // 8
    ):
        return True
    return _within_banded_edit_distance(shorter, longer, max_edits)


def _within_banded_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, max_edits: int
) -> bool:
    """Check edit distance with bit vectors (Myers, 1999), using only the diagonals reachable within ``max_edits``.

    Each column of the distance matrix is stored as ``top_distance`` plus two bitmasks, ``vp`` and ``vn``, marking
    the rows with a positive or negative vertical delta. The row window slides down once per strip of columns.
    Along the diagonal ending in the last cell, the distance never decreases and grows by at most one per column,
    so most calls exit early.
    """
    length_diff = len(longer) - len(shorter)
    slack = (max_edits - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), _STRIP):
        end = min(start + _STRIP, len(shorter))
        n_dropped = max(start - slack, 0) - top
        n_added = min(end + length_diff + slack, len(longer)) - bottom
        top_distance += _net_vertical_delta(vp, vn, n_dropped) + end - start
        vp = (vp | ((1 << n_added) - 1) << (bottom - top)) >> n_dropped
        vn = vn >> n_dropped
        top, bottom = top + n_dropped, bottom + n_added
        window_mask = (1 << (bottom - top)) - 1
        strip = shorter[start:end].tolist()
        for match_mask in map(
            _position_bitmasks(longer[top:bottom], list(set(strip))).get, strip
        ):
            diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | (window_mask ^ (diagonal_zero | vp))) << 1 | 1
            vp = (diagonal_zero & vp) << 1 | (window_mask ^ (diagonal_zero | hp))
            vn = diagonal_zero & hp
        vp, vn = vp & window_mask, vn & window_mask
        distance = top_distance + _net_vertical_delta(vp, vn, end + length_diff - top)
        if distance > max_edits or distance + len(shorter) - end <= max_edits:
            return distance <= max_edits
    return length_diff <= max_edits


def _position_bitmasks(sequence: np.ndarray, values: list[int]) -> dict[int, int]:
    """Map each value to a bitmask of the positions where it occurs in the sequence."""
    rows = np.packbits(
        sequence == np.array(values, sequence.dtype)[:, None], axis=1, bitorder="little"
    )
    return {
        value: int.from_bytes(row.tobytes(), "little")
        for value, row in zip(values, rows, strict=True)
    }


def _net_vertical_delta(vp: int, vn: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length, start = min(len(left), len(right)), 0
    while start < length:
        end = min(length, 4 * start + 64)
        mismatches = left[start:end] != right[start:end]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = end
    return length


def _build_repeat_table(rng: np.random.Generator) -> np.ndarray:
    """For each index in a circular array of random bits, count the steps up to and including the next advance."""
    should_advance = rng.integers(2, size=2**_RANDOM_TABLE_BITS, dtype=bool)
    should_advance[-1] = True
    advance_idx = np.flatnonzero(should_advance)
    return (
        np.repeat(advance_idx, np.diff(advance_idx, prepend=-1))
        - np.arange(len(should_advance))
        + 1
    ).astype(np.uint8)


def _moves(rng: np.random.Generator, n_samples: int) -> np.ndarray:
    """For each sample, generate the ascending positions selected by reservoir sampling with size one.

    A walk is sampled at the last of these positions that it reaches. That position is uniformly distributed over
    a walk of any length, and two walks share it as often as their lengths allow.
    """
    positions = np.zeros((_MOVES, n_samples))
    for i in range(1, _MOVES):
        positions[i] = np.minimum(
            np.floor((positions[i - 1] + 1) / (1 - rng.random(n_samples))), 2.0**60
        )
    return positions.T.astype(np.int64)


def _run_random_walks(
    characters: np.ndarray, lengths: np.ndarray, repeat_table: np.ndarray, n_walks: int
) -> np.ndarray:
    """Return how many times each walk emits each character of the concatenated texts.

    The repeat table is indexed by character hash plus step count, modulo the table size. Characters are
    interleaved so that one array operation advances every text by one character, for as long as enough texts
    remain to make vectorization worthwhile.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    offsets = sizes_to_offsets(lengths)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = sizes_to_offsets(n_active)
    vectorized_len = np.count_nonzero(n_active > _FEW_TEXTS)
    interleaved_idx = bounds[positions_within_segments(lengths)] + np.repeat(
        rank, lengths
    )
    char_hashes = np.empty(len(characters), np.int64)
    char_hashes[interleaved_idx] = _multiplicative_hash(characters, _RANDOM_TABLE_BITS)
    repeats = np.empty((n_walks, len(characters)), np.uint8)
    steps = np.repeat(
        np.arange(n_walks)[:, None] * (len(repeat_table) // n_walks),
        len(lengths),
        axis=1,
    )
    mask = np.int64(len(repeat_table) - 1)
    for start, count in zip(
        bounds[:vectorized_len].tolist(),
        n_active[:vectorized_len].tolist(),
        strict=True,
    ):
        if count < steps.shape[1]:
            steps = steps[:, :count].copy()
        repeats[:, start : start + count] = increments = repeat_table.take(
            (steps + char_hashes[start : start + count]) & mask
        )
        steps += increments
    repeats = repeats.take(interleaved_idx, axis=1)
    for text_idx in np.flatnonzero(lengths > vectorized_len):
        tail = slice(offsets[text_idx] + vectorized_len, offsets[text_idx + 1])
        for walk_idx, start_step in enumerate(steps[:, rank[text_idx]].tolist()):
            repeats[walk_idx, tail] = _finish_single_walk(
                char_hashes[interleaved_idx[tail]], repeat_table, start_step
            )
    return repeats


def _finish_single_walk(
    char_hashes: np.ndarray, repeat_table: np.ndarray, start_step: int
) -> np.ndarray:
    """Return the remaining repeat counts for one walk over one text, resuming at ``start_step``."""
    table = memoryview(repeat_table)
    mask = len(repeat_table) - 1
    steps = accumulate(
        memoryview(char_hashes),
        lambda step, char_hash: step + table[(step + char_hash) & mask],
        initial=start_step,
    )
    return np.diff(np.fromiter(steps, np.int64, len(char_hashes) + 1))


def _multiplicative_hash(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Hash values to ``n_bits`` bits with Fibonacci hashing. The multiplier is 2**32 divided by the golden ratio."""
    return (values.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - n_bits)
