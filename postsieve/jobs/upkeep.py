"""Post table maintenance: rescoring, backfilling and building derived outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents, times
from postsieve.models.moderator import Moderator
from postsieve.operators import posts, records, stored
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP
from postsieve.scratch import stashed
from postsieve.sources.tables import Sink
from postsieve.sources.topics import Topic

VERDICT_SCHEMA = schemas.struct(
    day=DATE,
    link=STRING,
    author=STRING,
    type=STRING,
    text=STRING,
    created_at=TIMESTAMP,
    injected_to_db_at=TIMESTAMP,
    is_hate_speech=BOOLEAN,
    attempt=STRING,
    is_replay=BOOLEAN,
    copies=LONG,
)


def rescored(stored_posts: DataFrame, moderator: Moderator) -> DataFrame:
    """Recompute the cleaned text and verdict of each post. Rows with null text are unchanged."""
    parsed_df = stored.with_parsed_extras(stored_posts).withColumnRenamed(
        "preprocessed_text", "old"
    )
    verdict = documents.build_field_map({VERDICT_FIELD: F.col(VERDICT_FIELD)})
    extras = documents.canonical_text(
        documents.merged(documents.fields("parsed_extras"), verdict)
    )
    updated_columns = {
        "preprocessed_text": F.coalesce("preprocessed_text", "old"),
        "extras": F.coalesce(
            documents.eager_when(F.isnotnull("text"), extras), "extras"
        ),
    }
    return (
        moderator.judge(parsed_df)
        .withColumns(updated_columns)
        .select(stored_posts.columns)
    )


def backfill(
    raw_topic: Topic, stored_posts: DataFrame, moderator: Moderator, table: Sink
) -> DataFrame:
    """Store the earliest raw post for each link missing from ``stored_posts``.

    Returns the inserted rows with their source ``partition_id`` and ``msg_offset``.
    """
    # Shuffle only links and positions, then re-parse just the messages to backfill.
    order_columns = ["produced_at", "partition_id", "msg_offset"]
    messages_df = raw_topic.read()
    raw_posts = records.usable(records.validate_records(messages_df, raw_topic.codec))
    links_df = raw_posts.select(
        posts.string_field(raw_posts, "link").alias("link"), *order_columns
    ).dropna()
    earliest_df = links_df.groupBy("link").agg(
        F.min(F.struct(order_columns)).alias("first")
    )
    missing_positions_df = earliest_df.join(
        stored_posts.select("link").distinct(), "link", "anti"
    ).select("first.*")
    missing_messages_df = messages_df.join(
        stashed(missing_positions_df), order_columns, "semi"
    )
    missing_posts = records.usable(
        records.validate_records(missing_messages_df, raw_topic.codec)
    )
    backfill_df = stashed(
        moderator.to_table_rows(
            missing_posts, table.schema, ["partition_id", "msg_offset"]
        )
    )
    table.append(backfill_df)
    return backfill_df


def build_verdict_table(stored_posts: DataFrame) -> DataFrame:
    """Build the analytics table: deduplicate retried inserts and extract verdict and run name."""
    deduplicated_df = stored_posts.groupBy(stored_posts.columns).agg(
        F.count("*").alias("copies")
    )
    enriched_df = stored.with_extras_metadata(deduplicated_df).withColumnsRenamed(
        {"verdict": VERDICT_FIELD, "run": posts.RUN_TAG}
    )
    return enriched_df.withColumn("day", times.day("injected_to_db_at")).select(
        VERDICT_SCHEMA.names
    )


def rebuild_topic(stored_posts: DataFrame, target: Topic) -> None:
    """Republish each stored row as its original message, preserving its stage timestamps."""
    target.append(records.encode(stored.to_posts(stored_posts), target.codec))
