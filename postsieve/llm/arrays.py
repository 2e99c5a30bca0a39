"""NumPy views over an Arrow batch of texts, for vectorized byte- and word-level operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE_BYTES = b" \t\n\v\f\r"

# Parallel arrays of text index, start and exclusive end. Offsets are relative to each text.
type Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - offsets(counts)[run_ids]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``; an oversized element gets its own."""
    cum_sizes, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_sizes, cum_sizes[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def greedy_fit_mask(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask that greedily fills ``limit`` in order, skipping sizes that do not fit."""
    is_selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes.tolist()):
        if size <= limit:
            is_selected[i], limit = True, limit - size
    return is_selected


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values; each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive hashes, indexed by its start position."""
    count = max(0, len(hashes) - width + 1)
    ngrams = hashes[:count].copy()
    for step in range(1, width):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += hashes[step : step + count]
    return splitmix64(ngrams)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them sorted."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, is_gap)], max_ends[np.append(is_gap, True)]


def merge_ranges_by_text(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Ranges:
    """Apply ``merge_ranges`` within each text."""
    base_offsets = text_ids.astype(np.int64) << 32
    starts, ends = merge_ranges(base_offsets + starts, base_offsets + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def lists(list_ids: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by ``list_ids``, which must be sorted ascending."""
    bounds = np.searchsorted(list_ids, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def ranges_to_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: int
) -> pa.Array:
    """Group ranges into ``count`` lists of ``start, end`` structs by the sorted ``text_ids``."""
    fields = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return lists(text_ids, pa.StructArray.from_arrays(fields, ["start", "end"]), count)


def spans_to_ranges(spans: pa.ListArray) -> Ranges:
    """Invert ``ranges_to_spans``, treating null lists as empty."""
    text_ids = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return text_ids, *(field.to_numpy() for field in spans.flatten().flatten())


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving other characters unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_set``."""
        table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer(self.data.translate(table), np.bool_)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def code_points(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        starts = self.bounds[text_ids]
        extra_bytes = np.searchsorted(self._tails, positions) - np.searchsorted(
            self._tails, starts
        )
        return positions - starts - extra_bytes

    def words(self, separators: bytes = WHITESPACE_BYTES) -> "Words":
        """Tokenize each text into maximal runs of bytes not in ``separators``."""
        is_gap = np.concatenate(([True], self.among(separators), [True]))
        is_edge = is_gap[:-1] | is_gap[1:]
        is_edge[self.bounds] = True
        starts = np.flatnonzero(is_edge & ~is_gap[1:])
        ends = np.flatnonzero(is_edge & ~is_gap[:-1])
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def spans(
        self, words: "Words", text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Convert sorted word ranges to a list of code point spans for each text."""
        base_offsets = words.bounds[text_ids]
        span_starts = self.code_points(text_ids, words.starts[base_offsets + starts])
        span_ends = self.code_points(text_ids, words.ends[base_offsets + ends - 1])
        return ranges_to_spans(text_ids, span_starts, span_ends, len(self))

    @cached_property
    def _tails(self) -> np.ndarray:
        """The positions of UTF-8 continuation bytes."""
        return np.flatnonzero(self.octets & 0xC0 == 0x80)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``; text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within one text."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def covered(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the words in each text covered by the ranges, which must not overlap."""
        return np.bincount(text_ids, ends - starts, len(self.counts)).astype(np.int64)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.ends - self.starts
        hashes = self._eight_bytes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        run_ids, chunk_idx = expand_run_lengths((lengths[long_words] - 1) // 8)
        word_idx = long_words[run_ids]
        offset = 8 * (chunk_idx + 1)
        chunk_hashes = self._eight_bytes(
            self.starts[word_idx] + offset, lengths[word_idx] - offset
        )
        np.add.at(hashes, word_idx, chunk_hashes)
        return hashes

    def _eight_bytes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start, salted with the word's ``remaining`` length."""
        sliding_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        salt = remaining.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return splitmix64((sliding_view[starts] << unused_bits) + salt)
