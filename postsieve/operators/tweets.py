"""Filtering of tweet search results and their conversion to posts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import times
from postsieve.operators.posts import new_post


@dataclass(frozen=True)
class TweetSearch:
    """Search criteria for original tweets in one language, posted within the lookback window.

    Tweets are filtered independently, so overlapping searches produce duplicates.
    """

    language: str = "id"
    look_back_seconds: int = times.MINUTE

    def since(self, fetched_at: Column | str = "fetched_at") -> Column:
        """Return the start of the lookback window for a search run at ``fetched_at``."""
        return times.add_seconds(fetched_at, -self.look_back_seconds)

    def in_language(self) -> Column:
        """Return whether the platform's language tag matches; null if there is no tag."""
        return F.col("lang") == self.language

    def is_original(self) -> Column:
        """Return whether the tweet is not a retweet, treating a null flag as original."""
        return ~F.equal_null("is_retweet", F.lit(True))

    def is_recent(self) -> Column:
        """Return whether the tweet is within its search's lookback window; null without a date."""
        return F.col("tweet_date") >= self.since()

    def matches(self) -> Column:
        """Return whether the tweet passes the language, retweet and recency filters."""
        return self.in_language() & self.is_original() & self.is_recent()


def to_posts(tweets_df: DataFrame) -> DataFrame:
    """Convert each tweet to a post."""
    return tweets_df.select(
        new_post(
            F.lit("twitter-tweet"),
            text=F.col("rendered_content"),
            author=F.col("username"),
            link=F.col("url"),
            created_at=times.format_seconds("tweet_date"),
        )
    )
