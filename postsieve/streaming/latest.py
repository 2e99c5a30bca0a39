"""The latest version of every post: one row per link, upserted from the result topic."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.operators import posts, stored
from postsieve.schemas import BOOLEAN, STRING, TIMESTAMP
from postsieve.sources.tables import KeyedTable
from postsieve.streaming.services import Consumer


class LatestPosts:
    """Stores the most recently ingested version of each post, keyed by link.

    Ties are broken by preferring the flagged version, then by text and author, so the result is
    unaffected by arrival order or duplicates.
    """

    SCHEMA = schemas.struct(
        link=STRING,
        author=STRING,
        text=STRING,
        flagged=BOOLEAN,
        injected_to_raw_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, self.SCHEMA, ["link"], _select_latest_versions
        )

    def start_from(self, stored_posts: DataFrame) -> None:
        """Backfill a new table from the post table."""
        self._table.start_from(_get_post_versions(stored_posts))

    def follow(self, result_consumer: Consumer) -> StreamingQuery:
        """Start a query that upserts each batch from the result topic by link."""
        return result_consumer.start(
            lambda batch, key: self._table.merge(
                _get_post_versions(posts.to_table_rows(batch)), key
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _get_post_versions(stored_posts: DataFrame) -> DataFrame:
    return stored.with_extras_metadata(stored_posts).filter(F.isnotnull("link"))


def _select_latest_versions(links: GroupedData) -> DataFrame:
    latest_version = F.max(F.struct("injected_to_raw_at", "flagged", "text", "author"))
    return links.agg(latest_version.alias("winner")).select("link", "winner.*")
