"""Coverage and yield reports for the search requests made to each platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions import times
from postsieve.operators import forum
from postsieve.operators.frames import union_all
from postsieve.operators.running import preceding_maxima
from postsieve.operators.tweets import TweetSearch


def fetch_yield(tweets_df: DataFrame, search: TweetSearch = TweetSearch()) -> DataFrame:
    """Count each search request's tweets by the first filter they fail, and its new links."""
    is_stale = ~F.coalesce(search.is_recent(), F.lit(False))
    outcome_conditions = {
        "other_language": ~F.coalesce(search.in_language(), F.lit(False)),
        "retweets": search.in_language() & ~search.is_original(),
        "too_old": search.in_language() & search.is_original() & is_stale,
        "published": search.matches(),
    }
    requests_df = tweets_df.groupBy("fetch_id").agg(
        F.count("*").alias("returned"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ],
        F.min("fetched_at").alias("fetched_at"),
    )
    new_link_counts_df = (
        tweets_df.filter(search.matches() & F.isnotnull("url"))
        .groupBy("url")
        .agg(F.min(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
        .groupBy("fetch_id")
        .count()
    )
    return requests_df.join(new_link_counts_df, "fetch_id", "left").select(
        "fetch_id",
        "returned",
        *outcome_conditions,
        F.zeroifnull("count").alias("first_seen"),
        times.format_iso(search.since()).alias("search_since"),
    )


def coverage_gaps(
    tweets_df: DataFrame, search: TweetSearch = TweetSearch()
) -> DataFrame:
    """Find intervals between consecutive requests that the later one's lookback window misses.

    A gap cannot occur within a period as long as the lookback window, so only the first and last
    request of each period are needed.
    """
    period = times.epoch_period("fetched_at", search.look_back_seconds).alias("period")
    periods_df = tweets_df.groupBy(period).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    gaps_df = preceding_maxima(
        periods_df, [], "period", times.epoch_day("first"), {"gap_start": "last"}
    )
    return (
        gaps_df.select("gap_start", search.since("first").alias("gap_end"))
        .withColumn("gap_seconds", times.seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > 0)
    )


def page_health(pages: forum.Pages, page_size: int = forum.PAGE_SIZE) -> DataFrame:
    """Count failed, empty and full pages, records and new links per kind and day."""
    requests_df = union_all(
        pages_df.select(
            F.lit(kind).alias("kind"),
            times.day("fetched_at").alias("day"),
            forum.is_successful_page().alias("good"),
            F.zeroifnull(F.array_size("data")).alias("elements"),
            F.array_size(F.array_compact("data")).alias("records"),
            F.col("data.permalink").alias("permalinks"),
        )
        for kind, pages_df in pages.items()
    )
    is_successful = F.col("good")
    daily_stats_df = requests_df.groupBy("kind", "day").agg(
        F.count("*").alias("pages"),
        F.count_if(~is_successful).alias("failed"),
        F.count_if(is_successful & (F.col("elements") == 0)).alias("empty_pages"),
        F.count_if(is_successful & (F.col("elements") >= page_size)).alias(
            "full_pages"
        ),
        F.sum(F.when(is_successful, F.col("records"))).alias("records"),
    )
    new_link_counts_df = (
        requests_df.filter(is_successful)
        .select(
            "kind", "day", F.explode(F.array_compact("permalinks")).alias("permalink")
        )
        .groupBy("kind", "permalink")
        .agg(F.min("day").alias("day"))
        .groupBy("kind", "day")
        .agg(F.count("*").alias("new_links"))
    )
    return daily_stats_df.join(new_link_counts_df, ["kind", "day"], "left").fillna(
        0, ["records", "new_links"]
    )
