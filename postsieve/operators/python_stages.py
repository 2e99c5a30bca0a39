"""User-defined Python transforms, applied to whole posts in Arrow batches on the executors."""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.operators import posts, records
from postsieve.session import prepare_workers

# Takes one post and returns zero or more posts; None means no output.
PostTransform = Callable[[dict], Iterable[dict] | None]

REASON_RAISED = "raised"
OUTPUT_HEADER = "output_no"
# The dead-letter schema plus the error message, if the transform raised an exception.
FAILED_POST_SCHEMA = schemas.struct(schemas.DEAD_LETTER, error=schemas.STRING)

_RESULT_SCHEMA = schemas.struct(
    output_no=schemas.INT, value=schemas.BINARY, error=schemas.STRING
)
_ARROW_TYPES = (pa.int32(), pa.binary(), pa.string())
_BYTES_PER_BATCH = 4 << 20
# Python limits conversions between str and int to a few thousand digits.
_MAX_INT_DIGITS = 600


@dataclass(frozen=True)
class TransformResults:
    """Results of a transform, with one row per output post and one per failed input.

    Cache or write out ``rows`` before using both outputs and failures, or the transform runs twice.
    """

    rows: DataFrame

    def posts(self) -> DataFrame:
        """Return the output posts, with a header that numbers each input's outputs from 1."""
        output_df = self.rows.filter(F.isnull("error"))
        output_header = F.create_map(
            F.lit(OUTPUT_HEADER), F.col("output_no").cast("string")
        )
        other_headers = F.map_filter(
            records.existing_headers(output_df), lambda key, _: key != OUTPUT_HEADER
        )
        return output_df.withColumn(
            "headers", F.map_concat(other_headers, output_header)
        ).drop(*_RESULT_SCHEMA.names)

    def failures(self) -> DataFrame:
        """Return ``FAILED_POST_SCHEMA`` rows holding the failed input or the unparseable output."""
        failed_df = self.rows.filter(F.isnotnull("error")).withColumn(
            "reason", F.lit(REASON_RAISED)
        )
        return failed_df.to(FAILED_POST_SCHEMA)


def apply_transform(posts_df: DataFrame, transform: PostTransform) -> TransformResults:
    """Call ``transform`` with each post as a dict, including unknown keys; it may mutate the dict.

    Numbers are passed as ``int`` or ``float``, or as ``Decimal`` if that would lose precision.
    If the transform raises, even after yielding some outputs, or returns anything other than JSON
    objects, that post gets an error and no outputs. Other posts are unaffected.
    """
    envelope_cols = [
        name
        for name in posts_df.columns
        if name in posts.ENVELOPE_COLUMNS and name != "message"
    ]
    input_df = posts_df.select(
        *envelope_cols, posts.as_json(posts_df).cast("binary").alias("value")
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for input_indices, *columns in _iter_result_batches(
                transform, batch["value"].to_pylist()
            ):
                arrays = [
                    batch[name].take(pa.array(input_indices)) for name in envelope_cols
                ]
                arrays += map(pa.array, columns, _ARROW_TYPES)
                yield pa.record_batch(arrays, [*envelope_cols, *_RESULT_SCHEMA.names])

    prepare_workers(posts_df.sparkSession)
    results_df = input_df.mapInArrow(
        transform_batches, schemas.struct(input_df.drop("value").schema, _RESULT_SCHEMA)
    )
    parse_error = F.when(
        F.isnull("message"), "an output has a key twice or is nested too deeply"
    )
    parsed_df = records.with_message(results_df).withColumn(
        "error", F.coalesce("error", parse_error)
    )
    return TransformResults(
        parsed_df.withColumn("value", F.when(F.isnotnull("error"), F.col("value")))
    )


def _iter_result_batches(
    transform: PostTransform, values: list[bytes]
) -> Iterator[list[tuple]]:
    """Yield results in size-limited columnar batches, with the input index as the first column."""
    rows, batch_bytes = [], 0
    for index, value in enumerate(values):
        try:
            outputs = [
                _encode_post(post) for post in transform(_decode_post(value)) or ()
            ]
            rows += [
                (index, output_no, output, None)
                for output_no, output in enumerate(outputs, 1)
            ]
            batch_bytes += sum(map(len, outputs))
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}".encode(
                errors="replace"
            ).decode()
            rows.append((index, 0, value, error_message))
        if batch_bytes >= _BYTES_PER_BATCH:
            yield list(zip(*rows))
            rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _decode_post(value: bytes) -> dict:
    return json.loads(value, parse_float=_parse_float, parse_int=_parse_int)


def _parse_int(text: str) -> int | Decimal:
    return int(text) if len(text) <= _MAX_INT_DIGITS else Decimal(text)


def _parse_float(text: str) -> float | Decimal:
    return float(text) if Decimal(repr(float(text))) == Decimal(text) else Decimal(text)


_DECIMAL_MARKER = uuid.uuid4().hex
_MARKED_DECIMAL_PATTERN = re.compile(f'"{_DECIMAL_MARKER}([^"]*)"')


def _encode_post(post: dict) -> bytes:
    """Serialize a post to JSON bytes.

    The encoder cannot write decimals as numbers, so they are written as marked strings and unquoted.
    """
    if not isinstance(post, dict):
        raise TypeError(
            f"the code must return posts as dicts, not as {type(post).__name__}"
        )
    text = json.dumps(
        post, allow_nan=False, separators=(",", ":"), default=_mark_decimal
    )
    return _MARKED_DECIMAL_PATTERN.sub(r"\1", text).encode()


def _mark_decimal(value: object) -> str:
    if isinstance(value, Decimal) and value.is_finite():
        return f"{_DECIMAL_MARKER}{value}"
    raise TypeError(f"{value!r} has no JSON form")
