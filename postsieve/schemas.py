"""Explicit schemas for all inputs and outputs; schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


TWEET = struct(
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
    url=STRING,
    username=STRING,
    rendered_content=STRING,
    tweet_date=TIMESTAMP,
    lang=STRING,
    is_retweet=BOOLEAN,
)

_FORUM_RECORD = struct(
    author=STRING,
    permalink=STRING,
    utc_datetime_str=STRING,
    created_utc=LONG,
    subreddit=STRING,
)
_PAGE = struct(page_id=LONG, fetched_at=TIMESTAMP, status=INT)
SUBMISSION = struct(struct(title=STRING, selftext=STRING), _FORUM_RECORD)
COMMENT = struct(struct(body=STRING), _FORUM_RECORD)
SUBMISSION_PAGE = struct(_PAGE, data=ArrayType(SUBMISSION))
COMMENT_PAGE = struct(_PAGE, data=ArrayType(COMMENT))
# Pruned schema for reading submission or comment pages without their text fields.
PAGE_OF_LINKS = struct(_PAGE, data=ArrayType(struct(permalink=STRING)))

CURSOR = struct(kind=STRING, last_created_utc=LONG)
GROUP_OFFSET = struct(
    group_id=STRING, topic=STRING, partition_id=LONG, next_offset=LONG
)

TOPIC_RECORD = struct(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    produced_at=TIMESTAMP,
    key=STRING,
    value=BINARY,
    headers=MapType(STRING, STRING),
    transport_error=STRING,
)
DEAD_LETTER = struct(TOPIC_RECORD, reason=STRING)

# The verdict has no dedicated column: it is stored in ``extras`` with the other overflow keys.
STORED_POST = struct(
    author=STRING,
    link=STRING,
    social_media=STRING,
    type=STRING,
    text=STRING,
    preprocessed_text=STRING,
    extras=STRING,
    created_at=TIMESTAMP,
    injected_to_raw_at=TIMESTAMP,
    injected_to_preprocessed_at=TIMESTAMP,
    injected_to_result_at=TIMESTAMP,
    injected_to_db_at=TIMESTAMP,
)

ABBREVIATION_LINE = struct(line_no=LONG, line=STRING)
STOP_WORD = struct(word=STRING)
MODEL_TERM = struct(term=STRING, idf=DOUBLE, weight=DOUBLE)
FITTED_TERM = struct(term=STRING, doc_count=LONG, idf=DOUBLE)
LABELLED_POST = struct(label_id=LONG, type=STRING, text=STRING, label=INT)

# Maps each post type to its platform.
PLATFORM_OF_TYPE = {
    "twitter-tweet": "twitter",
    "reddit-submission": "reddit",
    "reddit-comment": "reddit",
}
