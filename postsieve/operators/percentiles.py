"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses
two passes instead: it counts the values per block, then ranks only the blocks with a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.operators.frames import Lookup
from postsieve.scratch import stashed

# Blocks have a relative width of 0.07%, which limits a group of any size to tens of thousands.
_BLOCKS_PER_DOUBLING = 1_024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    unit: int = 1,
    **predicates: Column,
) -> DataFrame:
    """Compute ``count``, ``mean`` and one column per entry of ``quantiles`` for each group.

    ``value_col`` must hold non-null integers, and results are divided by ``unit``.
    Quantile q is linearly interpolated at position q(n-1) of the n sorted values. Each of
    ``predicates`` is a condition on ``value_col`` and adds a column counting the matching rows.
    """
    magnitude = F.floor(F.log2(F.abs(value_col) + 1) * _BLOCKS_PER_DOUBLING)
    block = (magnitude * F.sign(value_col).cast("long")).alias("block")
    values_df = df.withColumns(predicates).select(
        *keys, block, F.col(value_col).alias("value"), *predicates
    )
    positions = {
        name: (F.col("count") - 1) * quantile for name, quantile in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    group_stat_cols = ["count", "mean", *predicates]
    blocks_df = _rank_blocks(values_df, keys, list(predicates))
    target_blocks_df = stashed(
        blocks_df.filter(F.exists(F.array(*ranks), _contains_rank)).drop("copies")
    )

    lookup = Lookup.of(target_blocks_df)
    join_keys = [*keys, "block"]
    # Prefilter raw rows only with a broadcast join; duplicates could skew a shuffle join.
    filtered_df = (
        lookup.join(values_df, join_keys, "value", "semi")
        if lookup.lanes == 1
        else values_df
    )
    value_counts_df = filtered_df.groupBy(*join_keys, "value").agg(
        F.count("*").alias("copies")
    )
    joined_df = lookup.join(value_counts_df, join_keys, "value")
    block_window = Window.partitionBy(*keys, "block").orderBy("value")
    ranked_df = joined_df.withColumn(
        "first_rank",
        F.col("first_rank") + F.sum("copies").over(block_window) - F.col("copies"),
    )
    return ranked_df.groupBy(*keys).agg(
        F.max("count").alias("count"),
        *[F.max(name).alias(name) for name in predicates],
        (F.max("mean") / unit).alias("mean"),
        *[
            (_interpolate(position) / unit).alias(name)
            for name, position in positions.items()
        ],
    )


def _rank_blocks(
    values_df: DataFrame, keys: Sequence[str], flag_cols: Sequence[str]
) -> DataFrame:
    """Return each block's size and first rank, with its group's count, mean and flag counts."""
    blocks_df = values_df.groupBy(*keys, "block").agg(
        F.count("*").alias("copies"),
        F.sum(F.col("value").cast("double")).alias("total"),
        *[F.count_if(name).alias(name) for name in flag_cols],
    )
    group_window = Window.partitionBy(*keys)
    group_count = F.sum("copies").over(group_window)
    return blocks_df.select(
        *keys,
        "block",
        "copies",
        (F.sum("copies").over(group_window.orderBy("block")) - F.col("copies")).alias(
            "first_rank"
        ),
        group_count.alias("count"),
        (F.sum("total").over(group_window) / group_count).alias("mean"),
        *[F.sum(name).over(group_window).alias(name) for name in flag_cols],
    )


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("first_rank")).between(0, F.col("copies") - 1)


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
