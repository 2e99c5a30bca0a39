"""Plans that ingest tweets and forum records into the raw topic and monitor the API calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import documents
from postsieve.jobs import ingest
from postsieve.jobs.ingest import Feed, ForumFeed, TweetFeed
from postsieve.operators import forum, paging
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.reports import ingestion


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recent Indonesian tweets, excluding retweets, to the raw topic and read them back."""
    feed = TweetFeed(Dataset(spark, data_dir).table("tweets", spread=True))
    return _publish_and_read_posts(Workspace.anew(spark, "ingest-tweets"), [feed])


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the community's unread submissions as keyed messages and advance their cursor."""
    return _ingest_kind(spark, data_dir, forum.SUBMISSION)


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the community's unread comments as keyed messages and advance their cursor."""
    return _ingest_kind(spark, data_dir, forum.COMMENT)


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tweets, submissions and comments to one raw topic with a common schema."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "ingest-all")
    forum_feed = workspace.forum_feed(
        data.pages(spread=True), data.table("fetch_cursors")
    )
    return _publish_and_read_posts(
        workspace, [TweetFeed(data.table("tweets", spread=True)), forum_feed]
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the oldest unread page of each kind and save the new cursors (one scheduled run)."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "ingest-page")
    feed = _build_scheduled_feed(data, workspace, page_size=forum.PAGE_SIZE)
    ingest.publish([feed], workspace.topic("raw"))
    return forum.to_posts(feed.records, keep=["kind", "created_utc"]).select(
        *("kind", "text", "author", "link", "created_at", "created_utc"),
        forum.epoch_seconds_for_kind(feed.cursors.values()).alias("new_cursor"),
    )


def incremental_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tweets that match the search filter from unprocessed files (one scheduled run)."""
    workspace = Workspace.open(spark, "ingest-new-tweets")
    feed = workspace.tweet_feed(Dataset(spark, data_dir).tweet_folder())
    ingest.publish([feed], workspace.topic("raw"))
    return feed.posts().withColumn("extras", F.to_json("extras"))


def page_through_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all unread forum records in one run and return the equivalent pagination log."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "ingest-backlog")
    feed = _build_scheduled_feed(data, workspace)
    ingest.publish([feed], workspace.topic("raw"))
    return paging.build_page_log(feed.seconds, feed.started_from)


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the cursor table from the landed pages, without publishing anything."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "advance-cursor")
    return ingest.recover_cursors(
        data.pages(), workspace.cursors(data.table("fetch_cursors"))
    )


def tweet_fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets returned by each search request, by filter outcome."""
    return ingestion.fetch_yield(Dataset(spark, data_dir).table("tweets"))


def tweet_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges not covered by any search request."""
    return ingestion.coverage_gaps(Dataset(spark, data_dir).table("tweets"))


def fetch_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of failed, empty and full forum pages, and of new links."""
    return ingestion.page_health(Dataset(spark, data_dir).pages_of_links())


def _ingest_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, f"ingest-{kind}s")
    feed = _build_scheduled_feed(data, workspace, kind)
    return _publish_and_read_posts(workspace, [feed], F.col("key").alias("message_key"))


def _build_scheduled_feed(
    data: Dataset, workspace: Workspace, *kinds: str, page_size: int | None = None
) -> ForumFeed:
    folders = data.page_folders(*kinds)
    cursors = workspace.cursors(data.table("fetch_cursors"))
    catalogue = workspace.catalogue(folders)
    return ForumFeed.from_catalogue(
        catalogue, cursors, page_size=page_size, kinds=folders
    )


def _publish_and_read_posts(
    workspace: Workspace, feeds: list[Feed], *extra_cols: Column
) -> DataFrame:
    raw_topic = workspace.topic("raw")
    ingest.publish(feeds, raw_topic)
    return raw_topic.messages().select(
        *documents.string_columns("message", "text", "author", "link", "created_at"),
        *documents.string_columns("message", "social_media", "type"),
        documents.object_text("message", "extras"),
        *documents.string_columns("message", "injected_to_raw_at"),
        *extra_cols,
    )
