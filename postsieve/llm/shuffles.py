"""Joins and prefix sums that keep partitions balanced under key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.llm.tasks import temp_column_name
from postsieve.scratch import materialize_and_clean_up, stashed
from postsieve.session import SHUFFLE_PARTITIONS, overridden

# Spark config key for the maximum size of a table that ``lookup_join`` will broadcast.
MAX_LOOKUP_BYTES_CONF = "spark.postsieve.llm.maxLookupBytes"
_DEFAULT_LOOKUP_BYTES = 16 << 20
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT_BUCKET = 50
_MAX_ROWS_PER_WINDOW = 50_000
_MAX_LONG = 2**63 - 1
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def materialize_in_stages(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_and_clean_up``, removing shuffle files as each step is materialized."""
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return materialize_and_clean_up(compute_fn)


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize ``df`` and add unique, mostly contiguous row ids without a shuffle."""
    materialized_df = stashed(df.withColumn(id_column, F.monotonically_increasing_id()))
    partition_id = F.shiftright(id_column, _ROW_BITS)
    row_index = F.col(id_column) % (1 << _ROW_BITS)
    num_partitions = (materialized_df.select(F.max(partition_id)).first()[0] or 0) + 1
    return materialized_df.withColumn(
        id_column, row_index * num_partitions + partition_id
    )


def null_last(id_column: str) -> Column:
    """Return the id as a null-safe sort and join key, mapping null to the maximum long."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_LONG))


def document_key() -> dict[str, Column]:
    """Return a composite key to identify and sort documents, even with null or duplicate ids."""
    return {"doc_order": null_last("doc_id"), "text_hash": F.xxhash64("text")}


def partition_salt() -> Column:
    """Return a salt for identical rows. It is retry-safe, as a retried task gets the same rows."""
    return F.spark_partition_id()


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Mapping[str, Column],
    spread: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Run ``salted_join``, broadcasting ``table`` to avoid a shuffle if it is small enough."""
    if is_broadcastable(table):
        return salted_join(df, F.broadcast(table), join_keys, None, how)
    return salted_join(df, table, join_keys, spread, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Mapping[str, Column],
    spread: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a materialized ``table``, salting hot keys if ``spread`` is given.

    ``join_keys`` maps each key column of ``table`` to an expression over ``df``. If keys can be
    skewed, ``table`` must list them with their row counts in ``uses``. Rows with a hot key are then
    distributed across salt buckets by hashing ``spread`` and their current partition id.
    """
    value_cols = [name for name in table.columns if name not in (*join_keys, "uses")]
    right_aliases = {name: temp_column_name(name) for name in table.columns}
    left_aliases = {name: temp_column_name(name) for name in join_keys}
    df = df.withColumns({left_aliases[name]: expr for name, expr in join_keys.items()})
    table = table.withColumnsRenamed(right_aliases)
    conditions = [
        F.col(left_aliases[name]) == F.col(right_aliases[name]) for name in join_keys
    ]
    if spread is None:
        joined_df = df.join(table, conditions, how)
    else:
        key_cols = [right_aliases[name] for name in join_keys]
        num_buckets = salt_bucket_count(table, right_aliases["uses"])
        num_buckets_col = temp_column_name("lanes")
        left_salt_col = temp_column_name("lane")
        right_salt_col = temp_column_name("lane")
        hot_keys_df = table.filter(num_buckets > 1).select(
            *key_cols, num_buckets.alias(num_buckets_col)
        )
        df = df.join(F.broadcast(hot_keys_df), conditions, "left").drop(*key_cols)
        salt_hash = F.xxhash64(spread, partition_salt())
        df = df.withColumn(
            left_salt_col, F.pmod(salt_hash, F.coalesce(num_buckets_col, F.lit(1)))
        )
        table = table.withColumn(
            right_salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        joined_df = df.join(
            table, [*conditions, F.col(left_salt_col) == F.col(right_salt_col)], how
        )
        joined_df = joined_df.drop(num_buckets_col, left_salt_col, right_salt_col)
    result_df = joined_df.withColumns(
        {name: F.col(right_aliases[name]) for name in value_cols}
    )
    return result_df.drop(*left_aliases.values(), *right_aliases.values())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table fits within the broadcast threshold.

    Size is estimated as eight bytes per field and per row, plus each row's length as a string.
    """
    max_bytes = int(
        table.sparkSession.conf.get(MAX_LOOKUP_BYTES_CONF, str(_DEFAULT_LOOKUP_BYTES))
    )
    fixed_bytes = 8 * (len(table.columns) + 1) * table.count()
    string_bytes = F.sum(F.octet_length(F.struct("*").cast("string")))
    return fixed_bytes <= max_bytes and (
        fixed_bytes == 0
        or fixed_bytes + table.select(string_bytes).first()[0] <= max_bytes
    )


def salt_bucket_count(
    table: DataFrame, count_col: str, min_rows: int = _MIN_ROWS_PER_SALT_BUCKET
) -> Column:
    """Return each key's salt bucket count. Fewer than four keys per partition get more than one."""
    num_partitions = int(table.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    rows_per_bucket = (table.select(F.sum(count_col)).first()[0] or 0) / (
        _SALT_BUCKETS_PER_PARTITION * num_partitions
    )
    return F.ceil(F.col(count_col) / max(rows_per_bucket, min_rows))


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry of ``value_exprs``, in ``order_by`` order.

    The rows are range-partitioned and materialized to fix the partition boundaries. Each partition
    computes a local running sum and adds the total of the preceding partitions, taken from a
    broadcast table with one row per partition.
    """
    partition_col = temp_column_name("range")
    partitioned_df = stashed(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset_window = preceding_frame.orderBy(partition_col)
    local_window = preceding_frame.partitionBy(partition_col).orderBy(*order_by)
    totals_df = partitioned_df.groupBy(partition_col).agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    offsets_df = totals_df.withColumns(
        {name: F.sum(name).over(offset_window) for name in value_exprs}
    )
    prefix_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(expr).over(local_window))
        for name, expr in value_exprs.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), partition_col)
        .withColumns(prefix_sums)
        .drop(partition_col)
    )


def with_group_row_index(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    max_rows: int = _MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add ``place``, the zero-based row index within each ``key_col`` group in ``order_by`` order.

    Null keys form their own group. Groups with more than ``max_rows`` rows are sorted across
    multiple tasks. Ties are broken arbitrarily, and tied rows are also distributed across tasks.
    """
    df = df.drop("place")
    group_key = F.struct(key_col)
    offset_col = temp_column_name("first")
    salt_col = temp_column_name("task")
    group_sizes_df = df.groupBy(group_key.alias("group")).agg(
        F.count("*").alias("uses")
    )
    hot_keys_df = stashed(group_sizes_df.filter(F.col("uses") > max_rows))
    row_index = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(*order_by)).cast("long")
        - 1
    )
    if hot_keys_df.isEmpty():
        return df.withColumn("place", row_index)
    offsets_df = stashed(
        with_prefix_sums(hot_keys_df, ["group"], {offset_col: F.col("uses")})
    )
    joined_df = lookup_join(df, offsets_df, {"group": group_key}, F.xxhash64(*order_by))
    skewed_df = joined_df.filter(F.isnotnull(offset_col)).withColumn(
        salt_col, partition_salt()
    )
    indexed_skewed_df = with_prefix_sums(
        skewed_df, [offset_col, *order_by, salt_col], {"place": F.lit(1)}
    ).drop(salt_col)
    non_skewed_df = joined_df.filter(F.isnull(offset_col)).withColumn(
        "place", row_index
    )
    return non_skewed_df.union(
        indexed_skewed_df.withColumn("place", F.col("place") - F.col(offset_col))
    ).drop(offset_col)
