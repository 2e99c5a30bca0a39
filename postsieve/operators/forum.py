"""Transformations from forum search API pages to records and posts.

Submissions and comments share one DataFrame and are distinguished by the ``kind`` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions.text import message_key
from postsieve.operators.frames import union_all
from postsieve.operators.posts import new_post

SUBMISSION = "submission"
COMMENT = "comment"
PAGE_SCHEMAS = {SUBMISSION: schemas.SUBMISSION_PAGE, COMMENT: schemas.COMMENT_PAGE}
KINDS = tuple(PAGE_SCHEMAS)
RECORD_FIELDS = ("title", "selftext", *schemas.COMMENT.names)

# The base URL for permalinks, the default community and the size of a full page.
SITE = "https://reddit.com"
COMMUNITY = "indonesia"
PAGE_SIZE = 500

Pages = Mapping[str, DataFrame]


def is_successful_page() -> Column:
    """Return whether the request succeeded. Records on a failed page are never used."""
    return F.col("status") < 400


def is_submission() -> Column:
    """Return whether the record is a submission, the first post of a thread."""
    return F.col("kind") == SUBMISSION


def records(pages: Pages, keep: Sequence[str] = ()) -> DataFrame:
    """Explode successful pages of each kind into one row per record, with a 1-based ``record_no``.

    ``keep`` lists additional page columns to pass through.
    """
    return union_all(
        _explode_page_records(kind, pages_df, keep) for kind, pages_df in pages.items()
    )


def _explode_page_records(
    kind: str, pages_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    schema_fields = pages_df.schema["data"].dataType.elementType.names
    fields = [
        (
            f"record.{name}"
            if name in schema_fields
            else F.lit(None).cast("string").alias(name)
        )
        for name in RECORD_FIELDS
    ]
    record_no = (F.col("place") + 1).alias("record_no")
    return (
        pages_df.filter(is_successful_page())
        .select("page_id", *keep, F.posexplode("data").alias("place", "record"))
        .filter(F.isnotnull("record"))
        .select(F.lit(kind).alias("kind"), "page_id", record_no, *fields, *keep)
    )


def select_cursor_fields(pages: Pages) -> Pages:
    """Prune each record to the fields that cursors need, so that text fields are never read."""
    cursor_fields = ("created_utc", "subreddit")
    pruned_data = F.arrays_zip(
        *[F.col(f"data.{name}").alias(name) for name in cursor_fields]
    )
    return {
        kind: pages_df.withColumn("data", pruned_data)
        for kind, pages_df in pages.items()
    }


def filter_by_community(
    forum_records: DataFrame, community: str = COMMUNITY
) -> DataFrame:
    """Return the records whose subreddit exactly matches ``community``."""
    return forum_records.filter(F.col("subreddit") == community)


def epoch_seconds_for_kind(seconds_by_kind: Mapping[str, int]) -> Column:
    """Look up the epoch seconds for the row's kind, defaulting to 0."""
    map_args = [
        F.lit(item) for kind in KINDS for item in (kind, seconds_by_kind.get(kind) or 0)
    ]
    return F.create_map(*map_args)[F.col("kind")].cast("long")


def filter_after_cursors(
    forum_records: DataFrame, cursors: Mapping[str, int]
) -> DataFrame:
    """Return the records newer than their kind's cursor, the last epoch second already fetched."""
    return forum_records.filter(F.col("created_utc") > epoch_seconds_for_kind(cursors))


def unread(
    pages: Pages, cursors: Mapping[str, int], community: str = COMMUNITY
) -> DataFrame:
    """Return the community's records that have not been ingested yet."""
    return filter_after_cursors(filter_by_community(records(pages), community), cursors)


def post_text(null_placeholder: str = "None") -> Column:
    """Return a comment's body, or ``[title] selftext`` with ``null_placeholder`` for null parts."""
    title, selftext = (
        F.coalesce(field, F.lit(null_placeholder)) for field in ("title", "selftext")
    )
    submission_text = F.concat(F.lit("["), title, F.lit("] "), selftext)
    return F.when(is_submission(), submission_text).otherwise(F.col("body"))


def thread() -> Column:
    """Extract the thread id from the permalink, or null if there is none."""
    return F.nullif(F.regexp_extract("permalink", "/comments/([^/]*)", 1), F.lit(""))


def to_posts(
    forum_records: DataFrame, null_placeholder: str = "None", keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each record to a post keyed by its text hash; ``keep`` lists pass-through columns."""
    default_permalink = F.when(is_submission(), "/").otherwise(null_placeholder)
    post_columns = new_post(
        F.concat(F.lit("reddit-"), "kind"),
        text=post_text(null_placeholder),
        author=F.col("author"),
        link=F.concat(F.lit(SITE), F.coalesce("permalink", default_permalink)),
        created_at=F.col("utc_datetime_str"),
    )
    return forum_records.select(*keep, *post_columns).withColumn(
        "key", message_key("text")
    )
