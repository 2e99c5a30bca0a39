"""Validation, dead-letter filtering and payload decoding for topic records."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents
from postsieve.operators import posts
from postsieve.operators.codecs import JSON, Codec
from postsieve.operators.frames import with_pushdown_barrier

# The string field that each topic's consumer requires.
REQUIRED_FIELD_BY_TOPIC = {"raw": "text", "preprocessed": "preprocessed_text"}
# Columns that identify the source of an in-flight post.
LINEAGE_COLUMNS = (*posts.POSITION_COLUMNS, "headers")

_PARTITION_OFFSET_COLUMNS = ("partition_id", "msg_offset")
_DECODED_SCHEMA = schemas.struct(
    author=schemas.STRING,
    link=schemas.STRING,
    social_media=schemas.STRING,
    type=schemas.STRING,
    text=schemas.STRING,
    preprocessed_text=schemas.STRING,
    is_hate_speech=schemas.BOOLEAN,
    created_at=schemas.TIMESTAMP,
    injected_to_raw_at=schemas.TIMESTAMP,
    injected_to_preprocessed_at=schemas.TIMESTAMP,
    injected_to_result_at=schemas.TIMESTAMP,
)


def is_received() -> Column:
    """Return whether the record was read without a transport error."""
    return F.isnull("transport_error")


def value_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")


def with_message(records_df: DataFrame, codec: Codec = JSON) -> DataFrame:
    """Add the decoded payload as ``message``; null if it cannot be decoded."""
    return with_pushdown_barrier(records_df, "message", _decoded_value(codec))


def validate_records(
    records_df: DataFrame,
    codec: Codec = JSON,
    required: Mapping[str, str] = REQUIRED_FIELD_BY_TOPIC,
) -> DataFrame:
    """Add ``message`` and the first validation failure as ``reason`` (null for valid records).

    ``required`` maps a topic to the string field that its messages must have.
    """
    is_missing_text = F.lit(False)
    for topic, name in required.items():
        is_missing_text |= (F.col("topic") == topic) & F.isnull(
            documents.string("message", name)
        )
    extras = documents.member("message", "extras")
    has_valid_extras = (
        F.isnull(extras) | F.is_variant_null(extras) | documents.is_object(extras)
    )
    is_utf8 = F.is_valid_utf8(F.col("value").cast("string"))
    reason = (
        F.when(~is_received(), "transport")
        .when(value_bytes() == 0, "empty")
        .when(F.isnull("message"), F.when(is_utf8, "bad_json").otherwise("bad_utf8"))
        .when(~_is_object(), "not_object")
        .when(is_missing_text, "no_text")
        .when(~has_valid_extras, "bad_extras")
    )
    return with_pushdown_barrier(with_message(records_df, codec), "reason", reason)


def usable(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed ``validate_records`` as a posts DataFrame."""
    return validated_df.filter(F.isnull("reason")).select(
        *LINEAGE_COLUMNS, "produced_at", "message"
    )


def dead_letters(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed ``validate_records``, with position, raw bytes and reason."""
    return validated_df.filter(F.isnotnull("reason")).select(schemas.DEAD_LETTER.names)


def decode(
    records_df: DataFrame, codec: Codec = JSON, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode records into typed columns, collecting unknown keys in the JSON object ``rest``.

    A payload that is not a single object is marked ``corrupt`` and all its fields are null.
    ``keep`` lists additional columns to pass through.
    """
    messages_df = with_message(records_df, codec).select(
        *posts.POSITION_COLUMNS, *keep, "message"
    )
    is_object = _is_object()
    unknown_fields = documents.drop_fields(
        documents.fields("message"), [*_DECODED_SCHEMA.names, "extras"]
    )
    return messages_df.select(
        *posts.POSITION_COLUMNS,
        *keep,
        (~is_object).alias("corrupt"),
        *[posts.typed_field(messages_df, field) for field in _DECODED_SCHEMA],
        documents.object_text("message", "extras"),
        documents.canonical_text(F.when(is_object, unknown_fields)).alias("rest"),
    )


def encode(posts_df: DataFrame, codec: Codec = JSON) -> DataFrame:
    """Encode each post as a ``key, value, headers`` record."""
    return posts_df.select(
        "key" if "key" in posts_df.columns else F.lit(None).cast("string").alias("key"),
        codec.encode(posts_df).alias("value"),
        outgoing_headers(posts_df).alias("headers"),
    )


def existing_headers(df: DataFrame) -> Column:
    """Return ``headers``, or an empty map if the column is null or missing."""
    headers = F.coalesce(
        "headers" if "headers" in df.columns else F.lit(None), F.create_map()
    )
    return headers.cast("map<string,string>")


def outgoing_headers(df: DataFrame) -> Column:
    """Return the existing ``headers``, plus lineage headers for rows read from a topic.

    ``source_topic``, ``source_partition_id`` and ``source_msg_offset`` identify the input record.
    ``raw_partition_id`` and ``raw_msg_offset`` identify the originating raw record.
    """
    lineage = {
        f"source_{name}": F.col(name)
        for name in posts.POSITION_COLUMNS
        if name in df.columns
    }
    if not lineage:
        return existing_headers(df)
    lineage |= {
        f"raw_{name}": value
        for name, value in zip(_PARTITION_OFFSET_COLUMNS, raw_position(df))
    }
    map_args = (
        arg
        for name, value in lineage.items()
        for arg in (F.lit(name), value.cast("string"))
    )
    other_headers = F.map_filter(
        existing_headers(df), lambda key, _: ~key.isin(*lineage)
    )
    return F.map_concat(other_headers, F.create_map(*map_args))


def source_position() -> list[Column]:
    """Return the ``partition_id`` and ``msg_offset`` of a published record's source record."""
    return [
        F.col("headers")[f"source_{name}"].cast("long").alias(name)
        for name in _PARTITION_OFFSET_COLUMNS
    ]


def raw_position(df: DataFrame) -> list[Column]:
    """Return the ``partition_id`` and ``msg_offset`` of the originating raw record, if known."""

    def resolve_position(name: str) -> Column:
        header_value = (
            F.col("headers")[f"raw_{name}"] if "headers" in df.columns else F.lit(None)
        )
        has_position = {"topic", name} <= set(df.columns)
        column_value = (
            F.when(F.col("topic") == "raw", F.col(name))
            if has_position
            else F.lit(None)
        )
        return F.coalesce(column_value, header_value.try_cast("long")).alias(name)

    return [resolve_position(name) for name in _PARTITION_OFFSET_COLUMNS]


@lru_cache(maxsize=16)
def _decoded_value(codec: Codec) -> Column:
    """Build the decode expression, cached because it is too large to rebuild for every batch."""
    return codec.decode(F.col("value"))


def _is_object() -> Column:
    """Return whether ``message`` is an object.

    Looks up ``type`` first: nearly all messages have it, and it is much cheaper than the full check.
    """
    return F.isnotnull(documents.string("message", "type")) | documents.is_object(
        "message"
    )
