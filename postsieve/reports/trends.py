"""Hate speech trends by time, author and vocabulary.

All reports take the output of ``postsieve.operators.stored.live``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions import text, times
from postsieve.operators import stored
from postsieve.operators.frames import top_per_group
from postsieve.operators.stored import ACCOUNT_KEYS
from postsieve.reports.verdicts import flag_counts
from postsieve.scratch import checkpoint_dataframe


def daily_hate_rate(live_posts: DataFrame) -> DataFrame:
    """Compute the daily and trailing seven-day hate speech rates per platform."""
    daily = (
        live_posts.filter(F.isnotnull("created_at"))
        .groupBy("social_media", times.day("created_at").alias("day"))
        .agg(*flag_counts())
    )
    window = (
        Window.partitionBy("social_media")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn(
        "rate_7d", F.sum("flagged").over(window) / F.sum("posts").over(window)
    )


def hate_spikes(
    live_posts: DataFrame,
    baseline_hours: int = 24,
    factor: int = 3,
    min_flagged: int = 5,
) -> DataFrame:
    """Find hours when a platform's flagged count reached ``factor`` times its trailing average."""
    hourly_counts = (
        live_posts.filter(F.col("flagged") & F.isnotnull("created_at"))
        .groupBy(
            "social_media", times.epoch_period("created_at", times.HOUR).alias("hour")
        )
        .agg(F.count("*").alias("flagged"))
    )
    platform_window = Window.partitionBy("social_media").orderBy("hour")
    baseline_window = platform_window.rangeBetween(-baseline_hours, -1)
    with_baseline = hourly_counts.withColumns(
        {
            "recent": F.zeroifnull(F.sum("flagged").over(baseline_window)),
            "hours_known": F.col("hour") - F.min("hour").over(platform_window),
        }
    )
    flagged = F.col("flagged")
    is_spike = (flagged >= min_flagged) & (
        flagged * baseline_hours >= factor * F.col("recent")
    )
    return with_baseline.filter(
        is_spike & (F.col("hours_known") >= baseline_hours)
    ).select(
        "social_media",
        F.timestamp_seconds(F.col("hour") * times.HOUR).alias("hour_start"),
        "flagged",
        (F.col("recent") / baseline_hours).alias("baseline"),
    )


def top_flagged_authors(live_posts: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each platform's top authors by flagged post count, deduplicating posts by link."""
    unique_posts = (
        live_posts.filter(F.isnotnull("link") & F.isnotnull(stored.known_author()))
        .groupBy(*ACCOUNT_KEYS, "link")
        .agg(
            F.bool_or("flagged").alias("flagged"),
            F.max(F.when(F.col("flagged"), F.col("created_at"))).alias("flagged_at"),
        )
    )
    author_stats = unique_posts.groupBy(*ACCOUNT_KEYS).agg(
        *flag_counts(), F.max("flagged_at").alias("last_flagged_at")
    )
    flagged = author_stats.filter(F.col("flagged") > 0)
    return top_per_group(
        flagged, ["social_media"], [F.desc("flagged"), "author"], top_n
    ).select(
        "social_media",
        "place",
        "author",
        "posts",
        "flagged",
        "flagged_rate",
        "last_flagged_at",
    )


def hashtag_hate_rates(live_posts: DataFrame) -> DataFrame:
    """Compute the flagged rate and distinct author count per hashtag."""
    return (
        stored.explode_hashtags(live_posts)
        .groupBy("hashtag")
        .agg(*flag_counts(), F.count_distinct("author").alias("authors"))
    )


def mention_targets(live_posts: DataFrame) -> DataFrame:
    """Return accounts mentioned in flagged posts, with the distinct author count of those posts."""
    with_mentions = stored.with_mention_targets(
        live_posts.filter(text.MENTION.may_occur("text"))
    )
    flagged_author = F.when(F.col("flagged"), stored.known_author())
    return (
        with_mentions.withColumn("target", F.explode("targets"))
        .groupBy("social_media", "target")
        .agg(*flag_counts(), F.count_distinct(flagged_author).alias("flagging_authors"))
        .filter(F.col("flagged") > 0)
        .drop("flagged_rate")
    )


def flagged_term_odds(live_posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute each word's smoothed odds ratio of occurring in flagged versus unflagged posts."""
    # Add an empty-string sentinel to every post to get the totals in the same pass.
    words = F.array_union(
        text.split_cleaned_text("preprocessed_text"), F.array(F.lit(""))
    )
    by_word = live_posts.select("flagged", F.explode(words).alias("word")).groupBy(
        "word"
    )
    counts = by_word.agg(
        F.count_if("flagged").alias("flagged_posts"),
        F.count_if(~F.col("flagged")).alias("other_posts"),
    )
    frequent = checkpoint_dataframe(
        counts.filter(F.expr("flagged_posts + other_posts") >= min_posts)
    )
    totals = frequent.filter(F.col("word") == "")

    def compute_smoothed_odds(name: str) -> Column:
        return (F.col(name) + 0.5) / (totals.select(name).scalar() - F.col(name) + 0.5)

    odds_ratio = compute_smoothed_odds("flagged_posts") / compute_smoothed_odds(
        "other_posts"
    )
    return frequent.filter(F.col("word") != "").withColumn("odds_ratio", odds_ratio)


def copied_text_campaigns(live_posts: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Find cleaned texts posted by ``min_accounts`` or more accounts and flagged at least once."""
    account = F.when(F.isnotnull(stored.known_author()), F.struct(*ACCOUNT_KEYS))
    return (
        live_posts.filter(F.col("preprocessed_text") != "")
        .groupBy("preprocessed_text")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("flagged").alias("flagged"),
            F.count_distinct(account).alias("accounts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter((F.col("accounts") >= min_accounts) & (F.col("flagged") > 0))
    )
