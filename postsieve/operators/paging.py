"""Pagination of unread forum records, oldest first.

Cursors have one-second resolution, so a second is never split across pages: each page takes
``page_size`` records plus any others from the same second as the last one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.operators.forum import KINDS, PAGE_SIZE, epoch_seconds_for_kind
from postsieve.scratch import checkpoint_dataframe

# Paginate in blocks of about three days to limit the number of distinct seconds per task.
_BLOCK_SECONDS = 1 << 18


def is_on_oldest_page(unread_df: DataFrame, page_size: int = PAGE_SIZE) -> Column:
    """Return a predicate matching the unread records on the first page of their kind."""
    page_end_by_kind = {
        kind: _get_page_end_second(unread_df, kind, page_size) for kind in KINDS
    }
    return F.col("created_utc") <= epoch_seconds_for_kind(page_end_by_kind)


def _get_page_end_second(unread_df: DataFrame, kind: str, page_size: int) -> int | None:
    seconds_df = unread_df.filter(F.col("kind") == kind).select("created_utc")
    return (
        seconds_df.orderBy("created_utc")
        .limit(page_size)
        .agg(F.max("created_utc"))
        .first()[0]
    )


def build_page_log(
    unread_df: DataFrame,
    cursors: dict[str, int],
    page_size: int = PAGE_SIZE,
    block_seconds: int = _BLOCK_SECONDS,
) -> DataFrame:
    """Return every page that repeated calls would fetch, with its size and start and end cursors.

    A page boundary depends on all earlier pages, but a time block only needs its initial *fill*:
    the number of records already on the open page. Each block therefore computes its state
    transition for every possible fill, the transitions are applied in order, and then all blocks
    are split into pages in parallel.
    """
    blocks_df = checkpoint_dataframe(
        unread_df.groupBy("kind", "created_utc")
        .agg(F.count("*").alias("records"))
        .groupBy("kind", F.floor(F.col("created_utc") / block_seconds).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("created_utc", "records"))).alias(
                "seconds"
            )
        )
        .select("kind", "block", "seconds.created_utc", "seconds.records")
    )
    states_df = _resolve_block_start_states(
        _compute_block_transitions(blocks_df, page_size), cursors
    )
    segments_df = _split_blocks_into_pages(
        blocks_df.join(states_df, ["kind", "block"]), page_size
    )
    return segments_df.groupBy("kind", "page_no").agg(
        F.min("cursor_before").alias("cursor_before"),
        F.max("cursor_after").alias("cursor_after"),
        F.sum("records").alias("records"),
    )


def _compute_block_transitions(blocks_df: DataFrame, page_size: int) -> DataFrame:
    """Compute each block's completed page count and final fill for every possible initial fill."""

    @F.udf("struct<closed: array<long>, fill: array<long>>", useArrow=True)
    def compute_transition(record_counts: list[int]) -> tuple[list[int], list[int]]:
        cum_counts = np.cumsum(record_counts)
        page_start = -np.arange(page_size)
        closed_pages = np.zeros(page_size, dtype=np.int64)
        while (is_full := page_start + page_size <= cum_counts[-1]).any():
            page_start[is_full] = cum_counts[
                np.searchsorted(cum_counts, page_start[is_full] + page_size)
            ]
            closed_pages += is_full
        return closed_pages.tolist(), (cum_counts[-1] - page_start).tolist()

    last_second = F.array_max("created_utc").alias("last_second")
    return blocks_df.select(
        "kind", "block", last_second, compute_transition("records").alias("outcome")
    )


def _resolve_block_start_states(
    transitions_df: DataFrame, cursors: dict[str, int]
) -> DataFrame:
    """Return the page number, page fill and cursor at the start of each block."""

    def apply_transitions(key: tuple, blocks: pa.Table) -> pa.Table:
        kind = key[0].as_py()
        page_no, fill, cursor = 1, 0, cursors.get(kind, 0)
        start_states = []
        for block in blocks.sort_by("block").to_pylist():
            start_states.append(
                dict(
                    kind=kind,
                    block=block["block"],
                    page_no=page_no,
                    fill=fill,
                    second=cursor,
                )
            )
            page_no += block["outcome"]["closed"][fill]
            fill = block["outcome"]["fill"][fill]
            cursor = block["last_second"]
        return pa.Table.from_pylist(start_states)

    schema = "kind string, block long, page_no long, fill long, second long"
    return transitions_df.groupBy("kind").applyInArrow(apply_transitions, schema)


def _split_blocks_into_pages(blocks_df: DataFrame, page_size: int) -> DataFrame:
    """Split each block into segments, one for each page it overlaps."""
    segment_type = (
        "struct<page_no: long, cursor_before: long, cursor_after: long, records: long>"
    )

    @F.udf(f"array<{segment_type}>", useArrow=True)
    def split_block(
        seconds: list[int],
        record_counts: list[int],
        page_no: int,
        fill: int,
        cursor: int,
    ):
        cum_counts = np.cumsum(record_counts)
        offset, segments = 0, []
        while offset < cum_counts[-1]:
            end_index = min(
                np.searchsorted(cum_counts, offset + page_size - fill),
                len(cum_counts) - 1,
            )
            next_cursor = int(seconds[end_index])
            end_offset = int(cum_counts[end_index])
            segments.append(
                (page_no + len(segments), cursor, next_cursor, end_offset - offset)
            )
            offset, fill, cursor = end_offset, 0, next_cursor
        return segments

    page_segments = split_block("created_utc", "records", "page_no", "fill", "second")
    return blocks_df.select("kind", F.inline(page_segments))
