"""Tables maintained by streaming queries. Each plan drains its input and returns the final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import documents
from postsieve.operators import forum
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.streaming import tweets
from postsieve.streaming.dashboards import (
    HourlyHateRate,
    TopicThroughput,
    TrendingHashtags,
)
from postsieve.streaming.offenders import OffenderAlerts, PostingSessions
from postsieve.streaming.replies import FlaggedReplies


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and transport errors per topic and minute."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "throughput")
    throughput = TopicThroughput(spark, workspace.path("minutes"))
    throughput.follow(data.stream("topic_records"), workspace.run()).awaitTermination()
    return throughput.read()


def stream_hate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw stream and aggregate hourly hate speech counts per platform."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "hate-rate")
    rates = HourlyHateRate(spark, workspace.path("hours"))
    rates.follow(
        workspace.consumer("hours", data.topic("raw")), data.moderator()
    ).awaitTermination()
    return rates.read()


def stream_unique_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate matching tweets across fetches, publish them and read the posts back."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "unique-tweets")
    raw_topic = workspace.topic("raw")
    tweets.publish_unique(
        data.stream("tweets"), raw_topic, workspace.run()
    ).awaitTermination()
    post_cols = documents.string_columns(
        "message", "link", "author", "text", "created_at"
    )
    return raw_topic.messages().select(post_cols)


def stream_offender_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an author reaches three flagged posts within 24 hours."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "alerts")
    alerts = OffenderAlerts(spark, workspace.path("offenders"))
    alerts.follow(
        data.stream("stored_posts", spread=True), workspace.run()
    ).awaitTermination()
    return alerts.read()


def stream_hateful_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posts by author and return the sessions that contain hate speech."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "sessions")
    sessions = PostingSessions(spark, workspace.path("slots"))
    sessions.follow(
        data.stream("stored_posts", spread=True), workspace.run()
    ).awaitTermination()
    return sessions.read().filter(F.col("flagged") > 0)


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five hashtags in flagged posts per one-hour window, sliding every 15 minutes."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "trending")
    trending = TrendingHashtags(spark, workspace.path("hashtags"))
    trending.follow(
        data.stream("stored_posts", spread=True), workspace.run()
    ).awaitTermination()
    return trending.read()


def stream_flagged_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged replies from a thread's first 24 hours, with the submission's author."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "replies")
    replies = FlaggedReplies(spark, workspace.path("threads"))
    pages = {kind: data.stream(f"{kind}_pages", spread=True) for kind in forum.KINDS}
    replies.follow(pages, data.moderator(), workspace.run()).awaitTermination()
    return replies.read()
