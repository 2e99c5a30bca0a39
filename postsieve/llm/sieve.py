"""Find heavy-hitter keys among billions of small records, where most keys occur only once.

A record consists of a 64-bit hash ``key``, a ``pointer`` to its source and a ``weight``. Storing
records as Spark rows would multiply their size, so tasks sort them in NumPy and shuffle compressed
*packs*, one per key range. If there are too many ranges to fill the packs, additional shuffles
refine the ranges incrementally, as in a radix sort.

When a key reaches the threshold within one task, the task emits its records immediately and
forwards a single marker in their place. This prevents skew from hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.tasks import Batches, Columns, map_batches
from postsieve.session import SHUFFLE_PARTITIONS

_KEY, _POINTER, _WEIGHT = range(3)
_RECORD_BYTES = 24
_HEAVY_KEY_MARKER = -1
_RECORDS_PER_CHUNK = 1 << 19
_BITS_PER_SHUFFLE = 12
_HEAVY_RECORDS_PER_PACK = 1 << 12
_RANGES_PER_PARTITION = 4
# A pack with a null range holds records already identified as heavy hitters.
_PACK_SCHEMA = "range long, pack binary"

type Producer = Callable[[Batches], Iterable[np.ndarray]]


def records(
    keys: np.ndarray, pointers: np.ndarray, weights: np.ndarray | int
) -> np.ndarray:
    """Build records from uniformly distributed 64-bit keys, pointers >= 0 and weights > 0."""
    result = np.empty((len(keys), 3), np.int64)
    result[:, _KEY], result[:, _POINTER], result[:, _WEIGHT] = (
        keys.view(np.int64),
        pointers,
        weights,
    )
    return result


def pass_count(expected_records: int, base_passes: int) -> int:
    """Return the number of passes needed to limit disk usage to ``1 / base_passes`` of the records.

    All shuffle files of a pass are on disk at the same time, so more shuffles require more passes.
    """
    bits = math.log2(max(2, expected_records / base_passes / _RECORDS_PER_CHUNK))
    return base_passes * math.ceil(bits / _BITS_PER_SHUFFLE)


def find_heavy_hitters(
    source_df: DataFrame,
    produce: Producer,
    threshold: int,
    expected_records: int,
    bits_per_shuffle: int = _BITS_PER_SHUFFLE,
) -> DataFrame:
    """Return ``key, pointer, weight`` for records whose key's total weight is >= ``threshold``.

    ``produce`` generates roughly ``expected_records`` records from ``source_df``. The input must be
    materialized so that a retried task reads the same rows in the same order and partitions its
    records identically.
    """

    def to_columns(batches: Batches) -> Iterator[Columns]:
        for heavy in _filter_heavy_records(threshold, batches):
            yield dict(zip(("key", "pointer", "weight"), heavy.T))

    packs = _shuffle_by_key_range(
        source_df, produce, threshold, expected_records, bits_per_shuffle
    )
    return map_batches(packs, to_columns, "key long, pointer long, weight long")


def find_heavy_hitter_positions(
    source_df: DataFrame,
    produce: Producer,
    threshold: int,
    expected_records: int,
    block_size: int,
) -> DataFrame:
    """Like ``find_heavy_hitters``, but grouped into blocks of ``block_size`` consecutive pointers.

    Returns one row per ``block``, with the records' offsets in the block (``places``) and their
    ``weights``. Use this when many records qualify, since it avoids creating a row per record.
    """

    def group_by_block(batches: Batches) -> Iterator[Columns]:
        for heavy in _iter_chunks(_filter_heavy_records(threshold, batches)):
            heavy = heavy.take(np.argsort(heavy[:, _POINTER]), axis=0)
            blocks, offsets = np.divmod(heavy[:, _POINTER], block_size)
            bounds = np.append(_run_starts(blocks), len(blocks))
            lists = (
                pa.ListArray.from_arrays(bounds, arr)
                for arr in (offsets, heavy[:, _WEIGHT])
            )
            yield dict(
                zip(("block", "places", "weights"), (blocks[bounds[:-1]], *lists))
            )

    packs = _shuffle_by_key_range(
        source_df, produce, threshold, expected_records, _BITS_PER_SHUFFLE
    )
    partial_blocks = map_batches(
        packs, group_by_block, "block long, places array<long>, weights array<long>"
    )
    collected = F.collect_list(F.struct("places", "weights"))
    agg_exprs = (
        F.flatten(collected[name]).alias(name) for name in ("places", "weights")
    )
    return partial_blocks.groupBy("block").agg(*agg_exprs)


def _shuffle_by_key_range(
    source_df: DataFrame,
    produce: Producer,
    threshold: int,
    expected_records: int,
    bits_per_shuffle: int,
) -> DataFrame:
    """Pack all records and partition them into key ranges small enough to fit in a task."""
    min_ranges = _RANGES_PER_PARTITION * int(
        source_df.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    final_bits = math.ceil(
        math.log2(max(min_ranges, expected_records / _RECORDS_PER_CHUNK))
    )
    bits = min(bits_per_shuffle, final_bits)
    packs = map_batches(
        source_df, partial(_produce_packs, produce, threshold, bits), _PACK_SCHEMA
    )
    while bits < final_bits:
        repartitioned = _repartition_packs(packs, lanes=math.ceil(min_ranges / 2**bits))
        bits = min(bits + bits_per_shuffle, final_bits)
        packs = map_batches(
            repartitioned, partial(_split_key_ranges, threshold, bits), _PACK_SCHEMA
        )
    return _repartition_packs(packs, lanes=1)


def _repartition_packs(packs: DataFrame, lanes: int) -> DataFrame:
    """Salt each key range across at most ``lanes`` tasks, and sort so retries are deterministic."""
    pack_hash = F.xxhash64("pack")
    salt = F.when(F.isnull("range"), pack_hash).otherwise(
        F.pmod(pack_hash, F.lit(lanes))
    )
    return packs.repartition("range", salt).sortWithinPartitions("range", "pack")


def _produce_packs(
    produce: Producer, threshold: int, bits: int, batches: Batches
) -> Iterator[Columns]:
    return (
        _partition_chunk(chunk, threshold, bits)
        for chunk in _iter_chunks(produce(batches))
    )


def _split_key_ranges(threshold: int, bits: int, batches: Batches) -> Iterator[Columns]:
    for key_range, parts in _iter_key_ranges(batches):
        for chunk in _iter_chunks(parts):
            yield _partition_chunk(chunk, 0 if key_range is None else threshold, bits)


def _filter_heavy_records(threshold: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield heavy-hitter records, buffering only those whose key is still below the threshold."""
    for key_range, parts in _iter_key_ranges(batches):
        pending = np.empty((0, 3), np.int64)
        for chunk in _iter_chunks(parts):
            if key_range is not None:
                chunk, pending = _split_heavy_and_light(
                    np.concatenate((pending, chunk)), threshold
                )
            yield chunk


def _partition_chunk(chunk: np.ndarray, threshold: int, bits: int) -> Columns:
    """Pack a chunk by its keys' leading ``bits``. A ``threshold`` of 0 treats all keys as heavy."""
    heavy, pending = (
        _split_heavy_and_light(chunk, threshold) if threshold else (chunk, chunk[:0])
    )
    ranges = pending[:, _KEY] >> 64 - bits
    range_starts = _run_starts(ranges)
    range_parts = np.split(pending, range_starts)[1:]
    heavy_parts = np.split(heavy, range(0, len(heavy), _HEAVY_RECORDS_PER_PACK))[1:]
    # Transposing a pack into byte planes produces long runs, which compress very well.
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "range": [*ranges[range_starts].tolist(), *[None] * len(heavy_parts)],
        "pack": [
            compress(part.view(np.uint8).T.tobytes())
            for part in (*range_parts, *heavy_parts)
        ],
    }


def _split_heavy_and_light(
    chunk: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the heavy-hitter records, and the rest sorted by key with one marker per heavy key."""
    chunk = chunk.take(np.argsort(chunk[:, _KEY]), axis=0)
    key_starts = _run_starts(chunk[:, _KEY])
    is_heavy_key = np.add.reduceat(chunk[:, _WEIGHT], key_starts) >= threshold
    remove_mask = np.repeat(is_heavy_key, np.diff(key_starts, append=len(chunk)))
    heavy = chunk.compress(
        remove_mask & (chunk[:, _POINTER] != _HEAVY_KEY_MARKER), axis=0
    )
    markers = key_starts[is_heavy_key]
    chunk[markers, _POINTER], chunk[markers, _WEIGHT], remove_mask[markers] = (
        _HEAVY_KEY_MARKER,
        threshold,
        False,
    )
    return heavy, chunk.compress(~remove_mask, axis=0)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _iter_key_ranges(
    batches: Batches,
) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
    """Yield each key range in a partition with an iterator over its decompressed packs."""
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack(pack: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(decompress(pack), np.uint8).reshape(
            _RECORD_BYTES, -1
        )
        return byte_planes.T.copy().view(np.int64)

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for key_range, group in groupby(rows, lambda row: row[0]):
        yield key_range, (unpack(pack) for _, pack in group)


def _iter_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= _RECORDS_PER_CHUNK:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        chunk, buffer = np.concatenate(buffer), []
        yield chunk
