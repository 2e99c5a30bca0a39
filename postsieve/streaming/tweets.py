"""Streaming tweet ingestion with deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.functions import times
from postsieve.operators import tweets
from postsieve.operators.tweets import TweetSearch
from postsieve.sources.topics import Topic
from postsieve.streaming.runs import Run

_SALT_BUCKETS = 16


def deduplicate_stream(stream: DataFrame, event_time_col: str) -> DataFrame:
    """Emit each distinct row in the first batch it appears in, storing only its SHA-256 as state.

    Rows are first deduplicated within salt buckets, so that a row repeated millions of times does
    not overload one task. ``event_time_col`` is part of the state key, so a watermark can evict it.
    """
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(stream.drop(event_time_col).columns)), 256)
    )
    salted_df = stream.withColumns(
        {"_digest": digest, "_lane": F.spark_partition_id() % _SALT_BUCKETS}
    )
    partially_deduped_df = salted_df.dropDuplicates(
        ["_digest", event_time_col, "_lane"]
    )
    return partially_deduped_df.dropDuplicates(["_digest", event_time_col]).select(
        stream.columns
    )


def publish_unique(
    tweet_stream: DataFrame,
    target: Topic,
    run: Run,
    search: TweetSearch = TweetSearch(),
    lateness: str | None = None,
) -> StreamingQuery:
    """Publish tweets that match ``search``, dropping duplicates from overlapping searches.

    Edited text under the same link counts as a new post. Deduplication state is kept indefinitely
    unless ``lateness`` (e.g. ``7 days``) sets a watermark, beyond which late tweets may be dropped.
    """
    truncated_time = times.period_start("tweet_date", 1).alias("tweet_date")
    matched_df = tweet_stream.filter(search.matches())
    matched_df = matched_df.select(
        "url", "username", "rendered_content", truncated_time
    )
    if lateness is not None:
        matched_df = matched_df.withWatermark("tweet_date", lateness)
    deduped_df = deduplicate_stream(matched_df, "tweet_date")
    return run.start_aggregate(
        deduped_df, lambda batch, key: target.publish(tweets.to_posts(batch), key)
    )
