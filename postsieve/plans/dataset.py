"""Access to a plan's input dataset and output workspace."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.jobs.ingest import FAILED_PAGE_SCHEMA, ForumFeed, TweetFeed
from postsieve.models import training
from postsieve.models.classifiers import LinearClassifier
from postsieve.models.moderator import Moderator
from postsieve.models.stages import TextCleaner
from postsieve.operators import forum, posts, stored
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.tweets import TweetSearch
from postsieve.operators.wordlists import parse_abbreviations
from postsieve.scratch import make_unique_path
from postsieve.sources.catalogue import FileLedger, PageCatalogue
from postsieve.sources.cursors import CursorStore
from postsieve.sources.files import Location
from postsieve.sources.landing import CORRUPT_RECORD
from postsieve.sources.tables import AppendTable
from postsieve.sources.topics import FolderTopic, Source
from postsieve.streaming.groups import OffsetStore
from postsieve.streaming.runs import Run
from postsieve.streaming.services import Consumer

log = logging.getLogger(__name__)

# Spark config key for the persistent workspace root, which lets stateful plans resume.
WORKSPACES_KEY = "spark.postsieve.workspaces"

TABLES = {
    "tweets": schemas.TWEET,
    "submission_pages": schemas.SUBMISSION_PAGE,
    "comment_pages": schemas.COMMENT_PAGE,
    "fetch_cursors": schemas.CURSOR,
    "topic_records": schemas.TOPIC_RECORD,
    "group_offsets": schemas.GROUP_OFFSET,
    "stored_posts": schemas.STORED_POST,
    "abbreviation_lines": schemas.ABBREVIATION_LINE,
    "stop_words": schemas.STOP_WORD,
    "model_terms": schemas.MODEL_TERM,
    "labelled_posts": schemas.LABELLED_POST,
}


@dataclass(frozen=True)
class Dataset:
    """An input directory with a ``<name>.parquet`` file or directory for each of ``TABLES``.

    Pass ``spread`` to a reader when processing a row is much more expensive than reading it.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str, spread: bool = False) -> DataFrame:
        return self._location(name).read(TABLES[name], spread)

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        return self._location(name).stream(TABLES[name], spread)

    def topic(self, name: str | None) -> FolderTopic:
        """Return the named topic from ``topic_records``, or all topics if ``name`` is None."""
        return FolderTopic(self.spark, self._location("topic_records").path, name)

    def topic_fields(self, topic: str, *field_names: str) -> DataFrame:
        """Select the partition, offset, timestamp and given string fields of valid records."""
        valid_df = self.topic(topic).usable_posts()
        fields = [
            posts.string_field(valid_df, name).alias(name) for name in field_names
        ]
        return valid_df.select("partition_id", "msg_offset", "produced_at", *fields)

    def pages(self, *kinds: str, spread: bool = False) -> dict[str, DataFrame]:
        """Read the landed pages of the given kinds (both by default)."""
        return {
            kind: self.table(f"{kind}_pages", spread) for kind in kinds or forum.KINDS
        }

    def page_folders(self, *kinds: str) -> dict[str, str]:
        """Return the landing directories of the given page kinds (both by default)."""
        return {
            kind: self._location(f"{kind}_pages").path for kind in kinds or forum.KINDS
        }

    def tweet_folder(self) -> str:
        return self._location("tweets").path

    def pages_of_links(self) -> dict[str, DataFrame]:
        """Read all landed pages, pruning each record to its permalink."""
        locations = {kind: self._location(f"{kind}_pages") for kind in forum.KINDS}
        return {
            kind: location.read(schemas.PAGE_OF_LINKS)
            for kind, location in locations.items()
        }

    def live_posts(self) -> DataFrame:
        return stored.live(self.table("stored_posts", spread=True))

    def abbreviations(self) -> DataFrame:
        return parse_abbreviations(self.table("abbreviation_lines"))

    def cleaner(self) -> Cleaner:
        return Cleaner.load(self.table("abbreviation_lines"), self.table("stop_words"))

    def cleaning_stage(self) -> TextCleaner:
        return TextCleaner(self.table("abbreviation_lines"), self.table("stop_words"))

    def model(self) -> LinearClassifier:
        return LinearClassifier.load(self.table("model_terms"))

    def moderator(self) -> Moderator:
        return Moderator(self.cleaner(), self.model())

    def cleaned_raw(self, *field_names: str) -> DataFrame:
        """Return ``topic_fields`` for the raw topic, with ``preprocessed_text`` added."""
        return self.cleaner().clean(self.topic_fields("raw", "text", *field_names))

    def examples(self) -> DataFrame:
        return training.examples(
            self.table("labelled_posts", spread=True), self.cleaner()
        )

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"


@dataclass(frozen=True)
class Workspace:
    """An output directory holding a run's topics, tables and checkpoints, accessed by name."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, label: str) -> "Workspace":
        """Open the plan's persistent workspace if ``WORKSPACES_KEY`` is set, else a new one."""
        root = spark.conf.get(WORKSPACES_KEY, None)
        folder = (
            f"{root.rstrip('/')}/{label}" if root else make_unique_path(spark, label)
        )
        log.info("writing to %s", folder)
        return cls(spark, folder)

    @classmethod
    def anew(cls, spark: SparkSession, label: str) -> "Workspace":
        """Create a per-run workspace for a plan that has no state to resume from."""
        return cls(spark, cls.open(spark, label).new_path("run"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_path(self, name: str) -> str:
        """Return a timestamped path for a per-run artifact, such as a model."""
        return self.path(f"{name}-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}")

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(f"topics/{name}"), name)

    def table(
        self, name: str = "posts", schema: StructType = schemas.STORED_POST
    ) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def dead_letters(self) -> AppendTable:
        return self.table("dead_letters", schemas.DEAD_LETTER)

    def unreadable_lines(self) -> AppendTable:
        return self.table("unreadable_lines", CORRUPT_RECORD)

    def cursors(self, initial_cursors: DataFrame) -> CursorStore:
        """Return a persistent cursor store seeded from ``initial_cursors``."""
        store = CursorStore(self.spark, self.path("cursors"))
        store.start_from(initial_cursors)
        return store

    def forum_feed(self, pages: forum.Pages, initial_cursors: DataFrame) -> ForumFeed:
        """Open a feed of unread records, with a cursor store seeded from ``initial_cursors``."""
        failed_pages = self.table("failed_pages", FAILED_PAGE_SCHEMA)
        return ForumFeed.open(
            pages, self.cursors(initial_cursors), failed_pages=failed_pages
        )

    def tweet_feed(self, folder: str) -> TweetFeed:
        """Open a feed of tweets from the files in ``folder`` that are not yet processed."""
        file_log = FileLedger(self.spark, self.path("tweet_files"))
        return TweetFeed.from_new_files(
            folder, file_log, self.unreadable_lines(), TweetSearch()
        )

    def catalogue(self, folders: Mapping[str, str]) -> PageCatalogue:
        """Refresh the page catalogue from each kind's landing directory and return it."""
        catalogue = PageCatalogue(self.spark, self.path("catalogue"))
        catalogue.update(
            folders,
            self.table("failed_pages", FAILED_PAGE_SCHEMA),
            self.unreadable_lines(),
        )
        return catalogue

    def offsets(self, initial_offsets: DataFrame) -> OffsetStore:
        """Return a persistent offset store seeded from ``initial_offsets``."""
        store = OffsetStore(self.spark, self.path("group_offsets"))
        store.start_from(initial_offsets)
        return store

    def run(self, name: str = "main") -> Run:
        return Run(self.path(f"checkpoints/{name}"))

    def consumer(self, name: str, *sources: Source) -> Consumer:
        return Consumer(sources, self.dead_letters().append, self.run(name))
