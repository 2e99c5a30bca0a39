"""Hate speech reports over stored moderation results: volume, authors, targets and themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.models import themes
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.reports import networks, sketches, trends
from postsieve.sources.tables import OverwriteTable


def daily_hate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hate speech rate per platform and day, with a seven-day rolling rate."""
    return trends.daily_hate_rate(Dataset(spark, data_dir).live_posts())


def hate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a platform's flagged post count far exceeds its rolling baseline."""
    return trends.hate_spikes(Dataset(spark, data_dir).live_posts())


def top_flagged_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 authors per platform by flagged post count."""
    return trends.top_flagged_authors(Dataset(spark, data_dir).live_posts())


def hashtag_hate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hate speech rate per hashtag."""
    return trends.hashtag_hate_rates(Dataset(spark, data_dir).live_posts())


def mention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts mentioned in flagged posts, with distinct author counts."""
    return trends.mention_targets(Dataset(spark, data_dir).live_posts())


def flagged_term_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's odds ratio of appearing in flagged versus unflagged posts."""
    return trends.flagged_term_odds(Dataset(spark, data_dir).live_posts())


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coordinated abuse, where several accounts post the same flagged text."""
    return trends.copied_text_campaigns(Dataset(spark, data_dir).live_posts())


def flagged_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the flagged mention graph, so each dispute is one case."""
    return networks.flagged_mention_groups(Dataset(spark, data_dir).live_posts())


def offender_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's flagged post count and its influence in the mention graph."""
    return networks.offender_influence(Dataset(spark, data_dir).live_posts())


def distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily author sketches and use them to estimate distinct authors per day and overall."""
    workspace = Workspace.open(spark, "author-sketches")
    table = OverwriteTable(
        spark, workspace.path("sketches"), sketches.AUTHOR_SKETCH, partition_by="day"
    )
    table.replace(sketches.author_sketches(Dataset(spark, data_dir).live_posts()))
    period = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return sketches.distinct_authors(table.read(), period)


def frequent_flagged_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in flagged posts using a fixed-size sketch."""
    return sketches.frequent_flagged_words(Dataset(spark, data_dir).live_posts())


def flagged_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes from flagged posts, with their top terms and daily volume."""
    return themes.flagged_themes(Dataset(spark, data_dir).live_posts())
