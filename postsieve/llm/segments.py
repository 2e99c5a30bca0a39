"""Build shingle sets and split them into segments by partitioning the shingle hash space."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postsieve.llm.arrays import Texts, offsets, splitmix64, expand_run_lengths

_BAND_GROWTH = 1.5
# 0.5 segments per allowed difference is sufficient; more allow a choice of which ones to probe.
_SEGMENTS_PER_DIFFERENCE = 0.7
_SKETCH_BITS_PER_DIFFERENCE = 8
_MAX_SHINGLES = 1 << 30
_NO_WORD = -1


class SizeBand(NamedTuple):
    """Segment count and sketch size for sets with ``least`` to ``most`` shingles, inclusive."""

    band: int
    least: int
    most: int
    segments: int
    sketch_words: int


def size_bands(min_percent: int, max_shingles: int = _MAX_SHINGLES) -> list[SizeBand]:
    """Return size bands up to ``max_shingles``. Similar sets fall in the same or adjacent bands."""
    bands, min_size = [], 1
    while not bands or min_size <= max_shingles:
        max_size = (
            max(math.ceil(min_size * _BAND_GROWTH), -(-min_size * 100 // min_percent))
            - 1
        )
        max_differences = max_size * (100 - min_percent) // min_percent
        num_segments = math.ceil(_SEGMENTS_PER_DIFFERENCE * (max_differences + 1))
        sketch_words = math.ceil(
            _SKETCH_BITS_PER_DIFFERENCE * (max_differences + 1) / 64
        )
        bands.append(
            SizeBand(len(bands), min_size, max_size, num_segments, sketch_words)
        )
        min_size = max_size + 1
    return bands


def distinct_shingles(
    texts: pa.Array, width: int, set_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set id and hash of each distinct shingle. By default, each text is its own set.

    Shingles are deduplicated by their words, not their hashes. A non-blank text with fewer than
    ``width`` words produces a single shingle.
    """
    words = Texts.of(texts).lower().words()
    word_ids, vocabulary = words.encode()
    padded_ids = np.full(len(words) + width * len(texts), _NO_WORD, np.int32)
    padded_ids[np.arange(len(words)) + width * words.owners] = word_ids
    text_indices, positions = expand_run_lengths(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    starts = (words.bounds[:-1] + width * np.arange(len(texts)))[
        text_indices
    ] + positions
    rows = np.empty((len(starts), width + 1), np.int32)
    rows[:, width] = text_indices if set_ids is None else set_ids[text_indices]
    for offset in range(width):
        rows[:, offset] = padded_ids[starts + offset]
    rows = _distinct_rows(rows)
    word_hashes = np.append(Texts.of(vocabulary).words().hashes(), np.uint64(0))
    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[rows[:, offset]]
    return rows[:, width].astype(np.int64), splitmix64(hashes)


class Signatures(NamedTuple):
    """Parallel arrays of subset hashes, their set ids and their segment ids."""

    hashes: np.ndarray
    owners: np.ndarray
    segments: np.ndarray


def compute_signatures(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    bands: np.ndarray,
    segment_counts: np.ndarray,
) -> tuple[Signatures, Signatures]:
    """Return signatures for all full segments, even empty ones, and their one-shingle deletions.

    A signature is based on the sum of its shingle hashes, so deleting a shingle is a subtraction.
    """
    full_set_ids, full_segment_ids = expand_run_lengths(segment_counts)
    segment_ids = (shingles >> 33).view(np.int64) * segment_counts[set_ids] >> 31
    flat_indices = offsets(segment_counts)[set_ids] + segment_ids
    sums = splitmix64((bands[full_set_ids] << 32 | full_segment_ids).view(np.uint64))
    np.add.at(sums, flat_indices, shingles)
    full_signatures = Signatures(splitmix64(sums), full_set_ids, full_segment_ids)
    return full_signatures, Signatures(
        splitmix64(sums[flat_indices] - shingles), set_ids, segment_ids
    )


def sketches(
    set_ids: np.ndarray, shingles: np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    """Build a bitmap sketch of ``word_counts`` 64-bit words per set, flipping one bit per shingle.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., "Bitmap Filter", 2020).
    """
    sketch_offsets = offsets(word_counts)
    bitmap_words = np.zeros(sketch_offsets[-1], np.int64)
    word_indices = sketch_offsets[set_ids] + (
        (shingles >> 33).view(np.int64) * word_counts[set_ids] >> 31
    )
    np.bitwise_xor.at(bitmap_words, word_indices, 1 << (shingles & 63).view(np.int64))
    return pa.ListArray.from_arrays(sketch_offsets, bitmap_words)


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    distinct = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows)]
    ).unique()
    values = np.frombuffer(
        distinct.buffers()[1] or b"", rows.dtype, len(distinct) * rows.shape[1]
    )
    return values.reshape(-1, rows.shape[1])
