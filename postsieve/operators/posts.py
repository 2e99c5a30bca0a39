"""In-flight posts and their conversion to messages and table rows.

A *posts DataFrame* has one row per post. For posts read from a topic, the variant column
``message`` holds the original payload. Every other column outside the record envelope is a field
set by a stage, and overrides the message key of the same name. Stages therefore only add columns,
and unknown fields pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from postsieve import schemas
from postsieve.functions import documents, times

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "produced_at", "key", "headers", "message")
VERDICT_FIELD = "is_hate_speech"
RUN_TAG = "attempt"


def new_post(
    post_type: Column, text: Column, author: Column, link: Column, created_at: Column
) -> list[Column]:
    """Build the post fields common to all sources. ``post_type`` is prefixed with its platform."""
    return [
        text.alias("text"),
        author.alias("author"),
        link.alias("link"),
        created_at.alias("created_at"),
        F.substring_index(post_type, "-", 1).alias("social_media"),
        post_type.alias("type"),
        F.parse_json(F.lit("{}")).alias("extras"),
    ]


def stamp_name(stage: str) -> str:
    """Return the name of the timestamp field that records when a post reached ``stage``."""
    return f"injected_to_{stage}_at"


def with_stage_timestamps(
    posts: DataFrame, *stages: str, clock: Column | None = None
) -> DataFrame:
    """Add an arrival timestamp for each of ``stages``; defaults to the current time per post."""
    for name in map(stamp_name, stages):
        posts = posts.withColumn(name, times.now() if clock is None else clock)
        posts = posts.withColumn(name, times.format_micros(name))
    return posts


def string_field(posts: DataFrame, name: str) -> Column:
    """Return the current value of a string field, or null if it is missing or not a string."""
    return (
        F.col(name)
        if name in posts.columns
        else documents.string(_get_original_message(posts), name)
    )


def typed_field(posts: DataFrame, field: StructField) -> Column:
    """Return a string, boolean or timestamp field, or null if missing, mistyped or malformed."""
    if (
        field.name in posts.columns
        and posts.schema[field.name].dataType == field.dataType
    ):
        value = F.col(field.name)
    elif field.dataType == schemas.TIMESTAMP:
        value = times.parse(string_field(posts, field.name))
    elif field.dataType == schemas.STRING:
        value = string_field(posts, field.name)
    elif field.dataType == schemas.BOOLEAN:
        value = documents.boolean(_get_original_message(posts), field.name)
    else:
        raise ValueError(f"cannot read {field.simpleString()} from a message")
    return value.alias(field.name)


def extras_fields(posts: DataFrame) -> Column:
    """Return the fields of ``extras`` as a map, which is empty if ``extras`` is null or missing."""
    if "extras" in posts.columns:
        return documents.fields("extras")
    return documents.fields(documents.member(_get_original_message(posts), "extras"))


def tag_run(posts: DataFrame, run_name: str | None) -> DataFrame:
    """Tag posts as replayed by a load test run; an unnamed run is tagged with JSON null."""
    tag = documents.build_field_map({RUN_TAG: F.lit(run_name).cast("string")})
    tagged_extras = documents.merged(extras_fields(posts), tag)
    return posts.withColumn("extras", F.to_variant_object(tagged_extras))


def as_json(posts: DataFrame) -> Column:
    """Serialize each post as a JSON object, including null fields."""
    if "message" in posts.columns:
        return documents.restore_escaped_values(F.to_json(_fields_except(posts, ())))
    fields = F.struct([f"`{field.name}`" for field in _get_updated_fields(posts)])
    return documents.restore_escaped_values(
        F.to_json(fields, {"ignoreNullFields": "false"})
    )


def merge_extras(posts: DataFrame, table_cols: Sequence[str]) -> Column:
    """Merge all fields not in ``table_cols`` into ``extras`` and return it as a JSON string.

    The merge is shallow, and top-level fields take precedence.
    """
    unmapped_fields = _fields_except(posts, table_cols)
    return documents.canonical_text(
        documents.merged(extras_fields(posts), unmapped_fields)
    )


def to_table_rows(
    posts: DataFrame,
    schema: StructType = schemas.STORED_POST,
    clock: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform posts to the table schema and add the ``db`` stage timestamp.

    Fields not in ``schema`` are merged into ``extras``. ``keep`` lists columns to pass through.
    """
    posts = with_stage_timestamps(posts, "db", clock=clock)
    extras = merge_extras(posts, schema.names).alias("extras")
    columns = [
        extras if field.name == "extras" else typed_field(posts, field)
        for field in schema
    ]
    return posts.select(*keep, *columns)


def _get_original_message(posts: DataFrame) -> Column | str:
    return "message" if "message" in posts.columns else F.parse_json(F.lit("{}"))


def _get_updated_fields(
    posts: DataFrame, skip: Sequence[str] = ()
) -> list[StructField]:
    return [
        field for field in posts.schema if field.name not in (*ENVELOPE_COLUMNS, *skip)
    ]


def _fields_except(posts: DataFrame, names: Sequence[str]) -> Column:
    updates = {
        field.name: _json_value(field)
        for field in _get_updated_fields(posts, skip=names)
    }
    unchanged = documents.drop_fields(
        documents.fields(_get_original_message(posts)), [*names, *updates]
    )
    return F.map_concat(unchanged, documents.build_field_map(updates))


def _json_value(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return F.to_variant_object(value) if is_nested else value
