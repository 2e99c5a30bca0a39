"""Lookup joins between each row's words and a table that is too large to broadcast."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postsieve import schemas
from postsieve.operators.frames import join_skewed
from postsieve.scratch import checkpoint_dataframe, stashed
from postsieve.session import prepare_workers


def join_lookup_entries(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join rows with skewed keys to a lookup table that has one entry per ``key``.

    For batch input, keys are counted first and the entries for hot keys are broadcast. A stream
    cannot be counted in advance, so its keys are deduplicated within each block of rows instead.
    Join keys must not be null.
    """
    if df.isStreaming:
        matched_df = _lookup_by_block(
            df.withColumn("_found", F.array(key)), "_found", lookup_df, key
        )
        lookup_cols = {
            name: F.col("_found")[0][name] for name in lookup_df.columns if name != key
        }
        return matched_df.withColumns(lookup_cols).drop("_found")
    key_counts_df = (
        df.groupBy(key).agg(F.count("*").alias("_uses")).join(lookup_df, key, "left")
    )
    return join_skewed(df, stashed(key_counts_df), key, "_uses").drop("_uses")


def with_matches(
    df: DataFrame, words: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add an array with a struct of ``word`` and its lookup entry for each of ``words``, in order.

    ``lookup_df`` has one row per ``word``. Unmatched words get null lookup fields, and a null array
    is treated as empty. Supports batch and streaming input. Neither duplicate rows nor frequent
    words cause skew.
    """
    df = df.withColumn(output_col, words)
    entry = F.struct(lookup_df.columns).alias("entry")
    if df.isStreaming:
        return _lookup_by_block(df, output_col, lookup_df, "word")
    keyed_df = checkpoint_dataframe(
        df.withColumn("_key", F.monotonically_increasing_id())
    )
    exploded_df = keyed_df.select(
        "_key", F.posexplode(output_col).alias("_place", "word")
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("_place", entry)))[
        "entry"
    ].alias(output_col)
    matches_df = (
        join_lookup_entries(exploded_df, lookup_df, "word")
        .groupBy("_key")
        .agg(sorted_entries)
    )
    joined_df = keyed_df.drop(output_col).join(matches_df, "_key", "left").drop("_key")
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))


def build_block_lookup_requests(df: DataFrame, keys_col: str) -> DataFrame:
    """Build one ``block, key, rows`` request per distinct element of ``keys_col`` in each block.

    A block is one Arrow batch. Its rows are packed into one additional request with a null key.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distinct_keys = (
                pc.struct_field(batch["row"], [keys_col]).flatten().unique().drop_null()
            )
            request_keys = pa.concat_arrays(
                [pa.nulls(1, distinct_keys.type), distinct_keys]
            )
            offsets = np.append(0, np.full(len(request_keys), len(batch)))
            packed_rows = pa.ListArray.from_arrays(offsets, batch["row"])
            block_ids = pa.repeat(batch["id"][0], len(request_keys))
            yield pa.record_batch(
                {"block": block_ids, "key": request_keys, "rows": packed_rows}
            )

    prepare_workers(df.sparkSession)
    df = df.withColumn(keys_col, F.coalesce(keys_col, F.array()))
    row_type = df.schema.toNullable()
    key_type = row_type[keys_col].dataType.elementType
    # uuid() is seeded per partition, so a retried task generates the same IDs.
    packed_df = df.select(
        F.expr("uuid()").alias("id"), F.struct("*").cast(row_type).alias("row")
    )
    schema = schemas.struct(
        block=schemas.STRING, key=key_type, rows=ArrayType(row_type)
    )
    return packed_df.mapInArrow(build_requests, schema)


def _lookup_by_block(
    df: DataFrame, keys_col: str, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Replace each element of ``keys_col`` with its lookup entry, without streaming state.

    The lookup table is never replicated, and Python holds one block and its entries at a time.
    """

    def attach_entries(responses: pa.Table) -> pa.Table:
        block_rows = pc.list_flatten(responses["rows"]).combine_chunks()
        row_keys = pc.struct_field(block_rows, [keys_col])
        indices = pc.index_in(row_keys.flatten(), responses["key"].combine_chunks())
        matches = responses["entry"].combine_chunks().take(indices)
        offsets = np.append(0, np.cumsum(row_keys.value_lengths()))
        return pa.table(
            {"row": block_rows, "entries": pa.ListArray.from_arrays(offsets, matches)}
        )

    requests_df = build_block_lookup_requests(df, keys_col)
    entry_type = lookup_df.schema.toNullable()
    entries_df = lookup_df.select(
        F.col(key).cast("string").alias("listed"), F.struct("*").alias("entry")
    )
    # Null keys would all land in one partition, so a block's rows use the block ID as join key.
    join_key = F.coalesce(F.col("key").cast("string"), "block")
    joined_df = requests_df.join(entries_df, join_key == F.col("listed"), "left")
    entry = F.struct(
        [F.col("key") if c == key else F.col("entry")[c] for c in lookup_df.columns]
    )
    responses_df = joined_df.select(
        *requests_df.columns, entry.cast(entry_type).alias("entry")
    )
    row_type = requests_df.schema["rows"].dataType.elementType
    schema = schemas.struct(row=row_type, entries=ArrayType(entry_type))
    matched_df = responses_df.groupBy("block").applyInArrow(attach_entries, schema)
    enriched_row = F.col("row").withField(keys_col, F.col("entries"))
    return matched_df.select(enriched_row.alias("row")).select("row.*")
