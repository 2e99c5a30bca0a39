"""Detect benchmark contamination in training text using one FM-index per shard.

Each task splits its documents into shards, indexes one shard at a time and queries the index for
every benchmark phrase. Words are matched exactly rather than by hash, and no document is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.arrays import (
    Texts,
    lists,
    merge_ranges_by_text,
    offsets,
    spans_to_ranges,
    ranges_to_spans,
    expand_run_lengths,
)
from postsieve.llm.fm_index import FMIndex
from postsieve.llm.shuffles import partition_salt, lookup_join
from postsieve.llm.spans import SPANS_TYPE, replace_spans
from postsieve.llm.tasks import (
    Columns,
    temp_column_name,
    encode_utf8,
    with_computed_columns,
)
from postsieve.operators.frames import union_all
from postsieve.scratch import stashed

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Sentinel that terminates each document in an indexed shard. Word symbols start at the next value.
_DOCUMENT_END = 1
# Per-item overhead counted towards block size, in addition to the item's text and id.
_ITEM_BYTES = 16
_IDS = "array<string>"


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded benchmark items, with the start, width and item index of each window."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array
    size: int

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> "_Block":
        texts = Texts.of(pa.array([text for _, text in items], pa.binary()))
        words = texts.lower().words(SEPARATORS)
        (word_ids, vocabulary), widths = words.encode(), np.minimum(
            words.counts, window
        )
        item_idx, starts = expand_run_lengths(
            np.where(widths > 0, words.counts - widths + 1, 0)
        )
        windows = (
            arr.astype(np.int32)
            for arr in (words.bounds[item_idx] + starts, widths[item_idx], item_idx)
        )
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return cls(vocabulary, word_ids, *windows, item_ids, len(texts.data))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
    blocks_per_pass: int = 6,
) -> DataFrame:
    """Flag overlap between each document's ``text`` and a benchmark of ``item_id, text`` rows.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. ASCII case and punctuation are ignored. A document word is a hit if it lies within any
    occurrence of a window. Adds these columns:

    * ``n_words`` and ``n_hit``: the total and hit word counts;
    * ``item_ids``: the sorted string ids of items with at least one matching window;
    * ``removal_spans``: runs of hit words, as code point offsets;
    * ``clean_text``: the text with those spans removed;
    * ``contaminated``: true if there are hits and they cover at least ``min_percent`` of the words.

    Null and empty texts in either input have no words. Items that share an id are reported as one,
    and a null id is reported as an empty string. Duplicate rows get identical results, either input
    may be empty, and existing columns with the same names are overwritten.

    Each shard is indexed once per pass and queried with benchmark blocks of at most ``block_bytes``
    (an oversized item gets its own block). Only ``blocks_per_pass`` blocks are broadcast at a time,
    so a larger benchmark requires extra passes over the documents, which persist only their hits.
    The shard size is the greater of ``shard_bytes`` and the largest block's size; an oversized text
    gets its own shard.
    """
    hits_col = temp_column_name("hits")
    sc = docs_df.sparkSession.sparkContext
    empty_cols = {
        hits_col: F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast(_IDS),
    }
    digest = F.unhex(F.sha2(encode_utf8("text"), 256))
    prior_hit_dfs = []
    broadcast_blocks = None
    shard_size = shard_bytes

    def with_hits(df: DataFrame, blocks: Broadcast, portion_bytes: int) -> DataFrame:
        def search(shard: pa.Array, known: pa.Array) -> Columns:
            return dict(
                zip(output_cols, _search_shard(Texts.of(shard), known, blocks.value))
            )

        output_cols = (
            "n_words",
            "n_hit",
            "removal_spans",
            hits_col,
            found_col := temp_column_name("found"),
        )
        schema = f"n_words long, n_hit long, removal_spans {SPANS_TYPE}, {hits_col} {SPANS_TYPE}, {found_col} {_IDS}"
        df = with_computed_columns(
            df, search, schema, "text", F.col(hits_col), portion_bytes=portion_bytes
        )
        item_ids = F.sort_array(
            F.array_union(F.coalesce("item_ids", F.array()), found_col)
        )
        return df.withColumn("item_ids", item_ids).drop(found_col)

    for blocks in batched(_blocks(benchmark_df, block_bytes, window), blocks_per_pass):
        if broadcast_blocks is not None:
            hits_df = with_hits(
                docs_df.select("text").withColumns(empty_cols),
                broadcast_blocks,
                shard_size,
            ).filter("n_hit > 0")
            by_text = hits_df.groupBy(digest.alias("digest"), hits_col, "item_ids")
            prior_hit_dfs.append(stashed(by_text.agg(F.count("*").alias("uses"))))
            broadcast_blocks.destroy()
        broadcast_blocks = sc.broadcast(blocks)
        shard_size = max(shard_bytes, *(block.size for block in blocks))
    docs_df = docs_df.withColumns(empty_cols)
    if prior_hit_dfs:
        merge_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in empty_cols
        )
        known_hits_df = (
            union_all(prior_hit_dfs).groupBy("digest", "uses").agg(*merge_exprs)
        )
        docs_df = lookup_join(
            docs_df, stashed(known_hits_df), {"digest": digest}, partition_salt()
        )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    flagged_df = (
        with_hits(docs_df, broadcast_blocks, shard_size)
        .drop(hits_col)
        .withColumn("contaminated", is_contaminated)
    )
    return replace_spans(flagged_df, "removal_spans", "clean_text")


def _blocks(benchmark_df: DataFrame, block_bytes: int, window: int) -> Iterator[_Block]:
    """Yield benchmark items in size-bounded blocks; an empty benchmark yields one empty block."""
    items_df = benchmark_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), encode_utf8("text")
    )
    block, block_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(item_id) + len(text) + _ITEM_BYTES
        if block and block_size + item_size > block_bytes:
            yield _Block.of(block, window)
            block, block_size = [], 0
        block.append((item_id, bytes(text)))
        block_size += item_size
    yield _Block.of(block, window)


def _search_shard(texts: Texts, known: pa.ListArray, blocks: Sequence[_Block]) -> tuple:
    """Return each text's word count, hit count, code point spans, word spans and matched item ids.

    ``known`` holds the hit spans from earlier passes, as word offsets.
    """
    words = texts.lower().words(SEPARATORS)
    text_offsets, (word_ids, vocabulary) = (
        words.bounds + np.arange(len(texts) + 1),
        words.encode(),
    )
    symbols = np.full(text_offsets[-1], _DOCUMENT_END, np.int32)
    symbols[np.arange(len(words)) + words.owners] = word_ids + _DOCUMENT_END + 1
    index = FMIndex(symbols)
    hits = spans_to_ranges(known)
    matched_text_ids = []
    item_ids = []
    for block in blocks:
        positions, phrase_ids, widths, phrase_items = _find_occurrences(
            index, vocabulary, block
        )
        text_ids = np.searchsorted(text_offsets, positions, "right") - 1
        starts = positions - text_offsets[text_ids]
        hits = merge_ranges_by_text(
            *map(np.append, (text_ids, starts, starts + widths[phrase_ids]), hits)
        )

        text_ids, phrase_ids = _distinct_pairs(text_ids, phrase_ids)
        phrase_items = phrase_items.take(phrase_ids)
        text_ids, items = _distinct_pairs(
            text_ids.repeat(phrase_items.value_lengths()), phrase_items.flatten()
        )
        matched_text_ids.append(text_ids)
        item_ids.append(block.item_ids.take(items))
    order = np.argsort(text_ids := np.concatenate(matched_text_ids))
    return (
        words.counts,
        words.covered(*hits),
        texts.spans(words, *hits),
        ranges_to_spans(*hits, len(texts)),
        lists(text_ids[order], pa.concat_arrays(item_ids).take(order), len(texts)),
    )


def _find_occurrences(index: FMIndex, vocabulary: pa.Array, block: _Block) -> tuple:
    """Return each match's shard position and phrase id, and each phrase's width and items."""
    shard_word_ids = (
        pc.index_in(block.vocabulary, vocabulary).fill_null(-1).to_numpy()[block.words]
    )
    cum_missing = offsets(shard_word_ids < 0)
    windows = np.flatnonzero(
        cum_missing[block.starts] == cum_missing[block.starts + block.widths]
    )
    queries = (
        shard_word_ids + _DOCUMENT_END + 1,
        block.starts[windows],
        block.widths[windows],
    )
    rows, counts = index.search(*queries)
    windows, rows, counts = (values[counts > 0] for values in (windows, rows, counts))

    # Identical windows match the same index rows, so deduplicate to locate each phrase only once.
    widths = block.widths[windows]
    _, first_idx, phrase_ids = np.unique(
        rows << 32 | widths, return_index=True, return_inverse=True
    )
    match_phrase_ids, row_offsets = expand_run_lengths(counts[first_idx])
    phrase_ids, items = _distinct_pairs(phrase_ids, block.items[windows])
    phrase_items = lists(phrase_ids, pa.array(items), len(first_idx))
    return (
        index.locate(rows[first_idx][match_phrase_ids] + row_offsets),
        match_phrase_ids,
        widths[first_idx],
        phrase_items,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
