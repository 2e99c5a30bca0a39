"""Helpers for applying Python functions to Arrow batches in Spark tasks, in bounded text chunks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsieve.llm.arrays import slice_by_size
from postsieve.session import prepare_workers

# Intermediate arrays are tens of times larger than the text; this size keeps them in CPU cache.
MAX_CHUNK_BYTES = 256 << 10
_ROWS_PER_BATCH = 500
_BYTES_PER_BATCH = 4 << 20

type Columns = Mapping[str, Iterable]
type Batches = Iterator[pa.RecordBatch]


def temp_column_name(label: str) -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:8]}"


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, up to ``max_bytes`` each. A larger text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    text: Column | str = "text",
    *extra_cols: Column,
    portion_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to arrays of UTF-8 text.

    Only ``text`` and ``extra_cols`` are serialized to Python, and only once, regardless of how the
    result is used.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                compute(*(column[chunk] for column in columns)), schema=arrow_schema
            )
            for chunk in iter_text_chunks(columns[0], portion_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # The explode blocks predicate pushdown, which could otherwise evaluate the UDF twice.
    result_col = temp_column_name("result")
    result_df = df.select(
        "*",
        F.explode(F.array(compute_udf(encode_utf8(text), *extra_cols))).alias(
            result_col
        ),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to values."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_transform(batches: Batches) -> Batches:
        return (
            pa.record_batch(columns, schema=arrow_schema)
            for columns in transform(batches)
        )

    return df.mapInArrow(apply_transform, schema)


def map_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``transform`` takes a partition's rows as dicts and yields tuples."""
    column_names = StructType.fromDDL(schema).names

    def iter_records(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def apply_transform(batches: Batches) -> Iterator[Columns]:
        for results in _batch_results(transform(iter_records(batches))):
            yield dict(zip(column_names, map(list, zip(*results))))

    return map_batches(df, apply_transform, schema)


def _batch_results(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for result in results:
        batch.append(result)
        batch_bytes += sum(
            len(value) for value in result if isinstance(value, (bytes, str))
        )
        if len(batch) == _ROWS_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
