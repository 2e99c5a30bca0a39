"""Running totals and row numbers that never shuffle a whole group into one task.

Ordered rows are split into blocks. Each block is computed independently and then combined with
the aggregate of the preceding blocks, so the only group-wide window sees one row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.operators.frames import join_null_safe
from postsieve.scratch import checkpoint_dataframe

Aggregate = Callable[[Column | str], Column]


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    sums: Mapping[str, Column | str],
) -> DataFrame:
    """Add a cumulative sum per group for each of ``sums``, including the current row.

    ``order_by`` must be unique within a group, and ``block`` must be non-decreasing in that order.
    """
    return _with_running_aggregates(
        df, keys, order_by, block, sums, F.sum, _add_carry, Window.currentRow
    )


def preceding_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    maxima: Mapping[str, Column | str],
) -> DataFrame:
    """Add the maximum of each of ``maxima`` over the group's preceding rows; null for the first.

    ``order_by`` must be unique within a group, and ``block`` must be non-decreasing in that order.
    """
    return _with_running_aggregates(
        df, keys, order_by, block, maxima, F.max, F.greatest, -1
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group by ``order_by``, which must be unique within a group.

    Blocks are range partitions, so they stay balanced even when the values are skewed.
    """
    sorted_df = checkpoint_dataframe(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_block": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    blocks_df = sorted_df.groupBy(*keys, "_block").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    first_row_number = _add_carry(
        F.lit(1), F.sum("rows").over(_preceding_blocks_window(keys))
    )
    offsets_df = blocks_df.select(
        *keys, "_block", (first_row_number - F.col("first_id")).alias("_shift")
    )
    joined_df = join_null_safe(sorted_df, offsets_df, [*keys, "_block"])
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    values: Mapping[str, Column | str],
    aggregate: Aggregate,
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    with_blocks_df = checkpoint_dataframe(df.withColumn("_block", block))
    block_aggs_df = with_blocks_df.groupBy(*keys, "_block").agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    carried = block_aggs_df.select(
        *keys,
        "_block",
        *[
            aggregate(name)
            .over(_preceding_blocks_window(keys))
            .alias(f"_carried_{name}")
            for name in values
        ],
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, frame_end)
    return join_null_safe(with_blocks_df, carried, [*keys, "_block"]).select(
        *df.columns,
        *[
            combine(
                aggregate(value).over(running_window), F.col(f"_carried_{name}")
            ).alias(name)
            for name, value in values.items()
        ],
    )


def _preceding_blocks_window(keys: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))
