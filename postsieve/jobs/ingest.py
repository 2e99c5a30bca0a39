"""Ingest landed search results into the raw topic or directly into the post table."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.models.moderator import Moderator
from postsieve.operators import forum, paging, posts, records, tweets
from postsieve.operators.frames import join_null_safe, create_local_df, union_all
from postsieve.operators.tweets import TweetSearch
from postsieve.scratch import checkpoint_dataframe, stashed
from postsieve.sources import landing
from postsieve.sources.catalogue import FileLedger, PageCatalogue, has_unread_records
from postsieve.sources.cursors import CursorStore
from postsieve.sources.tables import AppendTable, Sink
from postsieve.sources.topics import Topic

log = logging.getLogger(__name__)

FAILED_PAGE_SCHEMA = schemas.struct(
    kind=schemas.STRING, page_id=schemas.LONG, status=schemas.INT
)


@dataclass(frozen=True)
class TweetFeed:
    """Landed tweets and the search used to filter them."""

    landed: DataFrame
    search: TweetSearch = field(default_factory=TweetSearch)
    on_ingested: Callable[[], None] | None = None

    @classmethod
    def from_new_files(
        cls,
        folder: str,
        file_log: FileLedger,
        quarantine_table: AppendTable,
        search: TweetSearch,
    ) -> "TweetFeed":
        """Create a feed from unprocessed files only, reading each file once.

        Malformed lines are written to ``quarantine_table`` once, even if a failed call is retried.
        """
        files = file_log.new_files(folder)
        landed = landing.LandedData(
            stashed(landing.read_files(files, schemas.TWEET).lines)
        )
        landed.report_unreadable(quarantine_table)
        return cls(landed.rows, search, lambda: file_log.mark_taken(files))

    def posts(self) -> DataFrame:
        return tweets.to_posts(self.landed.filter(self.search.matches()))

    def mark_ingested(self) -> None:
        """Mark the files as processed. Tweets have no cursor; each search has its own lookback."""
        if self.on_ingested:
            self.on_ingested()


@dataclass(frozen=True)
class ForumFeed:
    """The forum ``records`` to ingest in one run, with its initial cursors in ``started_from``.

    ``seconds`` holds the same records without their content, and is far cheaper to read.
    """

    records: DataFrame
    seconds: DataFrame
    cursors: CursorStore
    started_from: dict[str, int]

    @classmethod
    def open(
        cls,
        pages: forum.Pages,
        cursors: CursorStore,
        community: str = forum.COMMUNITY,
        page_size: int | None = None,
        failed_pages: AppendTable | None = None,
    ) -> "ForumFeed":
        """Create a feed of all unread records or, given ``page_size``, the oldest page per kind.

        Failed pages are skipped and written once to ``failed_pages``, or logged if it is not set.
        """
        _report_failed_pages(pages, failed_pages)
        start_cursors = cursors.values()
        unread_df = forum.unread(pages, start_cursors, community)
        timestamps_df = forum.unread(
            forum.select_cursor_fields(pages), start_cursors, community
        )
        is_in_batch = (
            F.lit(True)
            if page_size is None
            else paging.is_on_oldest_page(timestamps_df, page_size)
        )
        return cls(
            unread_df.filter(is_in_batch),
            timestamps_df.filter(is_in_batch),
            cursors,
            start_cursors,
        )

    @classmethod
    def from_catalogue(
        cls,
        catalogue: PageCatalogue,
        cursors: CursorStore,
        community: str = forum.COMMUNITY,
        page_size: int | None = None,
        kinds: Iterable[str] = forum.KINDS,
    ) -> "ForumFeed":
        """Like ``open``, but prune files using the catalogue and read each remaining file once.

        Each record also includes its source ``file``.
        """
        start_cursors, pages = cursors.values(), {}
        for kind in kinds:
            files = catalogue.files_to_open(kind, start_cursors, community, page_size)
            pages[kind] = landing.read_files(files, forum.PAGE_SCHEMAS[kind]).located
        community_df = forum.filter_by_community(
            forum.records(pages, keep=["file"]), community
        )
        batch_df = stashed(forum.filter_after_cursors(community_df, start_cursors))
        if page_size is not None:
            batch_df = batch_df.filter(paging.is_on_oldest_page(batch_df, page_size))
        return cls(batch_df, batch_df, cursors, start_cursors)

    def posts(self) -> DataFrame:
        return forum.to_posts(self.records)

    def mark_ingested(self) -> None:
        self.cursors.advance(self.seconds)


Feed = TweetFeed | ForumFeed


def ingest(feeds: list[Feed], write: Callable[[DataFrame], None]) -> None:
    """Write the posts of all feeds, then advance the cursors.

    Delivery is at-least-once: a failure between the two steps duplicates posts in the next run.
    """
    write(union_all(feed.posts() for feed in feeds))
    for feed in feeds:
        feed.mark_ingested()


def publish(feeds: list[Feed], raw_topic: Topic) -> None:
    """Append the posts of all feeds to the raw topic."""
    ingest(feeds, raw_topic.publish)


def build_file_ingest_report(
    catalogue: PageCatalogue, feed: ForumFeed, community: str = forum.COMMUNITY
) -> DataFrame:
    """Report each catalogued file's ingested count and unread status before and after the run."""
    counts_df = feed.records.groupBy("kind", "file").agg(F.count("*").alias("taken"))
    files_df = catalogue.read(community)
    return files_df.join(counts_df, ["kind", "file"], "left").select(
        *files_df.columns,
        has_unread_records(feed.started_from).alias("needed_before"),
        F.zeroifnull("taken").alias("taken"),
        has_unread_records(feed.cursors.values()).alias("needed_after"),
    )


def moderate(
    feeds: list[Feed], moderator: Moderator, table: Sink, dead_letters: Sink
) -> None:
    """Classify and store the posts of all feeds in one batch, dead-lettering those with null text."""

    def write(new_posts: DataFrame) -> None:
        timestamped_df = posts.with_stage_timestamps(new_posts, "raw")
        null_text_df = records.encode(timestamped_df.filter(F.isnull("text")))
        dead_letters.append(
            null_text_df.selectExpr("*", "'raw' AS topic", "'no_text' AS reason")
        )
        table.append(
            moderator.to_table_rows(
                timestamped_df.filter(F.isnotnull("text")), table.schema
            )
        )

    ingest(feeds, write)


def recover_cursors(
    pages: forum.Pages, cursors: CursorStore, community: str = forum.COMMUNITY
) -> DataFrame:
    """Advance each cursor to the latest landed record without publishing anything.

    Returns ``kind, old_cursor, new_records, last_created_utc`` for every kind.
    """
    old_cursors_df = cursors.read().withColumnRenamed("last_created_utc", "old")
    unread_df = forum.unread(
        forum.select_cursor_fields(pages), cursors.values(), community
    )
    kinds_df = create_local_df(
        old_cursors_df.sparkSession, [(kind,) for kind in pages], "kind string"
    )
    old_cursor = F.coalesce(F.max("old"), F.lit(0))
    updates_df = checkpoint_dataframe(
        union_all([old_cursors_df, unread_df, kinds_df])
        .groupBy("kind")
        .agg(
            old_cursor.alias("old_cursor"),
            F.count("created_utc").alias("new_records"),
            F.coalesce(F.max("created_utc"), old_cursor).alias("last_created_utc"),
        )
    )
    cursors.merge(updates_df)
    return updates_df


def _report_failed_pages(pages: forum.Pages, table: AppendTable | None) -> None:
    failed_df = union_all(
        df.filter(~forum.is_successful_page()).select(
            F.lit(kind).alias("kind"), "page_id", "status"
        )
        for kind, df in pages.items()
    )
    if table is not None:
        table.append(
            join_null_safe(failed_df, table.read(), FAILED_PAGE_SCHEMA.names, "anti")
        )
        return
    for kind, page_id, status in failed_df.toLocalIterator():
        log.warning(
            "skipping %s page %s, which failed with status %s", kind, page_id, status
        )
