"""An FM-index (Ferragina and Manzini, 2000) over word ids, with batched phrase queries."""

import numpy as np


class FMIndex:
    """A phrase search index over positive symbols that does not store the original sequence.

    Stores the Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled at text
    positions that are multiples of ``sample_rate``. Rows correspond to suffixes in sorted order.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, using backward search.

        Phrase ``i`` is ``symbols[starts[i]:starts[i] + lengths[i]]``. All of its symbols must occur
        in the index.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        active, matched = np.arange(len(starts)), 0
        while len(
            active := active[(low[active] < high[active]) & (lengths[active] > matched)]
        ):
            matched += 1
            bounds = np.stack((low[active], high[active]))
            symbol_idx = starts[active] + lengths[active] - matched
            low[active], high[active] = self._preceding.sorted_rank(
                bounds, symbols[symbol_idx]
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            samples = self._sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._positions[samples] + steps
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


class WaveletTree:
    """A pointerless wavelet tree with one bit vector per level (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << bit != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus equal ones before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & 1 << bit != 0
            )
            ones = level.rank(positions)
            positions = np.where(is_set, level.zeros + ones, positions - ones)
        return positions


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        ones = np.bitwise_count(self._blocks).astype(np.int64)
        self._ones_before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & low_mask
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique zero sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each pass.
    """
    size = len(text)
    bits = max(1, int(text.max()).bit_length())
    prefix_len = 63 // bits
    keys = np.zeros(size, np.int64)
    padded = np.pad(text, (0, prefix_len))
    for step in range(prefix_len):
        keys = keys << bits | padded[step : step + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        order[rows], ranks[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order
