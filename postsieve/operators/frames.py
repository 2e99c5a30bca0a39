"""DataFrame utilities shared across jobs."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.session import SHUFFLE_PARTITIONS

# Session config key that limits the size of the tables a ``Lookup`` broadcasts.
MAX_LOOKUP_ROWS_KEY = "spark.postsieve.maxLookupRows"
_DEFAULT_LOOKUP_ROWS = 200_000
_LOOKUP_BYTES_PER_ROW = 160
_MAX_SALT_BUCKETS = 512
_NUM_HOT_KEYS = 1_000


def with_pushdown_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and references do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot push through a generator, so the value is exploded from a one-element array.
    """
    return rows.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    rows: DataFrame, table: DataFrame, join_key: str, frequency_col: str
) -> DataFrame:
    """Inner join skewed rows to a materialised table with one row per ``join_key``.

    A fixed number of hot keys, ranked by the table's ``frequency_col``, are broadcast. Only rows
    with other keys are shuffled.
    """
    hot_keys = F.broadcast(
        table.orderBy(F.desc(frequency_col), join_key).limit(_NUM_HOT_KEYS)
    )
    return rows.join(hot_keys, join_key).union(
        rows.join(hot_keys, join_key, "anti").join(table, join_key)
    )


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= top_n)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so reading it starts no Python worker."""
    parsed_schema, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the query planner recognises as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def is_within_size_limits(rows: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Return whether a table of scalar columns fits both limits, measuring it on the executors."""
    row_bytes = sum(
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in rows.columns
    )
    row_count, total_bytes = rows.select(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return row_count <= max_rows and total_bytes <= max_bytes


def collect_if_small(rows: DataFrame, max_rows: int, max_bytes: int) -> pa.Table | None:
    """Collect a lookup table to Arrow if it fits both broadcast limits; otherwise return None."""
    return rows.toArrow() if is_within_size_limits(rows, max_rows, max_bytes) else None


@dataclass(frozen=True)
class Lookup:
    """A lookup table for joining to batch or streaming rows with arbitrarily skewed keys.

    The table is broadcast if its measured size is small. Otherwise the join is salted: the table is
    replicated across ``lanes`` salt buckets and each key's rows are distributed among them.
    """

    table: DataFrame
    lanes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        max_rows = int(
            table.sparkSession.conf.get(MAX_LOOKUP_ROWS_KEY, str(_DEFAULT_LOOKUP_ROWS))
        )
        if is_within_size_limits(table, max_rows, _LOOKUP_BYTES_PER_ROW * max_rows):
            return cls(table, 1)
        num_partitions = int(table.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        return cls(table, min(4 * num_partitions, _MAX_SALT_BUCKETS))

    def join(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        spread: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Null-safe join ``rows`` to the table; the salt source ``spread`` should vary within a key."""
        if self.lanes == 1:
            return join_null_safe(rows, F.broadcast(self.table), join_keys, how)
        salted_rows = rows.withColumn(
            "_lane", F.pmod(F.hash(spread), F.lit(self.lanes))
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1)))
        replicated_table = self.table.withColumn("_lane", all_salts)
        return join_null_safe(
            salted_rows, replicated_table, [*join_keys, "_lane"], how
        ).drop("_lane")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for reuse within the block, then unpersist."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
