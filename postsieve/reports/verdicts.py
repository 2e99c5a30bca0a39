"""Moderation reports on newly classified posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import times
from postsieve.models.moderator import Moderator
from postsieve.operators import forum, stored
from postsieve.operators.frames import top_per_group
from postsieve.operators.posts import VERDICT_FIELD


def flag_counts(flagged: Column | str = "flagged") -> list[Column]:
    """Return the aggregate expressions ``posts``, ``flagged`` and ``flagged_rate``."""
    return [
        F.count("*").alias("posts"),
        F.count_if(flagged).alias("flagged"),
        (F.count_if(flagged) / F.count("*")).alias("flagged_rate"),
    ]


def flagged_by_type(scored_posts: DataFrame) -> DataFrame:
    """Compute flagged counts and the mean ``score`` of all posts per ``type``."""
    return scored_posts.groupBy("type").agg(
        *flag_counts(F.col("score") > 0), F.avg("score").alias("mean_score")
    )


def review_queue(scored_posts: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top-scoring flagged texts per day and platform, deduplicated by cleaned text."""
    candidates = (
        scored_posts.filter(F.col("score") > 0)
        .groupBy(
            times.day("produced_at").alias("day"), "social_media", "preprocessed_text"
        )
        .agg(
            F.min("link").alias("link"),
            F.count("*").alias("copies"),
            F.max("score").alias("score"),
        )
    )
    order_by = [F.round("score", 6).desc(), "preprocessed_text"]
    return top_per_group(candidates, ["day", "social_media"], order_by, top_n).select(
        "day", "social_media", "place", "preprocessed_text", "link", "copies", "score"
    )


def score_forum_records(pages: forum.Pages, moderator: Moderator) -> DataFrame:
    """Classify distinct forum records with non-null text, adding the verdict as ``flagged``."""
    unique_records = (
        forum.records(pages).select("kind", *forum.RECORD_FIELDS).distinct()
    )
    with_text = unique_records.withColumn("text", forum.post_text()).filter(
        F.isnotnull("text")
    )
    return moderator.judge(with_text).withColumnRenamed(VERDICT_FIELD, "flagged")


def subreddit_hate_rates(classified_records: DataFrame) -> DataFrame:
    """Compute the hate speech rate and distinct flagged author count per subreddit and kind."""
    flagged_author = F.when(F.col("flagged"), stored.known_author())
    return classified_records.groupBy("subreddit", "kind").agg(
        *flag_counts(), F.count_distinct(flagged_author).alias("flagged_authors")
    )


def thread_hate_summary(classified_records: DataFrame) -> DataFrame:
    """Summarize hate speech per thread with comments, including the submission's verdict."""
    is_comment = ~forum.is_submission()
    flagged = F.col("flagged")
    return (
        classified_records.withColumn("thread", forum.thread())
        .filter(F.isnotnull("thread"))
        .groupBy("thread")
        .agg(
            F.count_if(is_comment).alias("comments"),
            F.count_if(is_comment & flagged).alias("flagged_comments"),
            F.count_distinct(F.when(is_comment, stored.known_author())).alias(
                "commenters"
            ),
            F.min(F.when(is_comment & flagged, F.col("created_utc"))).alias(
                "first_flagged_utc"
            ),
            F.bool_or(F.when(forum.is_submission(), flagged)).alias(
                "submission_flagged"
            ),
        )
        .filter(F.col("comments") > 0)
    )


def verdict_drift(stored_posts: DataFrame, moderator: Moderator) -> DataFrame:
    """Measure agreement between ``moderator`` and the stored verdicts per day and type."""
    comparable = stored.with_extras_metadata(stored_posts).dropna(
        subset=["text", "verdict"]
    )
    old_verdict = F.col("verdict")
    new_verdict = F.col(VERDICT_FIELD)
    return (
        moderator.judge(comparable)
        .groupBy(times.day("injected_to_db_at").alias("day"), "type")
        .agg(
            F.count_if(old_verdict & new_verdict).alias("both_flag"),
            F.count_if(old_verdict & ~new_verdict).alias("only_old"),
            F.count_if(~old_verdict & new_verdict).alias("only_new"),
            F.count_if(~old_verdict & ~new_verdict).alias("neither"),
            (F.count_if(old_verdict == new_verdict) / F.count("*")).alias("agreement"),
        )
    )
