"""Build sources, sinks and models from parsed CLI options."""

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.jobs.ingest import FAILED_PAGE_SCHEMA, Feed, ForumFeed, TweetFeed
from postsieve.models.classifiers import Classifier, load_classifier
from postsieve.models.moderator import Moderator
from postsieve.models.stages import TextCleaner
from postsieve.operators import forum
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.python_stages import FAILED_POST_SCHEMA
from postsieve.operators.tweets import TweetSearch
from postsieve.operators.wordlists import log_rejected_lines
from postsieve.sources import landing
from postsieve.sources.catalogue import FileLedger, PageCatalogue
from postsieve.sources.cursors import CursorStore
from postsieve.sources.database import SqlTable
from postsieve.sources.files import Location
from postsieve.sources.tables import AppendTable
from postsieve.sources.topics import FolderTopic, KafkaTopic, Source, Topic
from postsieve.streaming.counting import MessageCounts
from postsieve.streaming.groups import (
    OffsetStore,
    ReaderGroups,
    Subscription,
    subscribed,
)
from postsieve.streaming.runs import Run
from postsieve.streaming.services import Consumer
from postsieve.streaming.supervision import EVENT, Backoff, Supervisor
from postsieve.streaming.tracing import Tracer

PASSWORD_ENV_VAR = "POSTSIEVE_DB_PASSWORD"

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Wiring:
    """Factory for a command's dependencies. Each method reads only the options it needs."""

    spark: SparkSession
    options: Namespace

    def source(self, name: str | None) -> Topic:
        return self._topic(self.options.source, name)

    def target(self, name: str | None) -> Topic:
        return self._topic(self.options.target, name)

    def table(self) -> AppendTable | SqlTable:
        if not self.options.table.startswith("jdbc:"):
            return AppendTable(self.spark, self.options.table, schemas.STORED_POST)
        jdbc_options = dict(self.options.jdbc_option)
        if PASSWORD_ENV_VAR in os.environ:
            jdbc_options["password"] = os.environ[PASSWORD_ENV_VAR]
        return SqlTable(
            self.spark, self.options.table, self.options.jdbc_table, jdbc_options
        )

    def dead_letters(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.options.dead_letters}/records", FAILED_POST_SCHEMA
        )

    def unreadable_lines(self) -> AppendTable:
        path = f"{self.options.dead_letters}/lines"
        return AppendTable(self.spark, path, landing.CORRUPT_RECORD)

    def run(self, name: str = "main") -> Run:
        options = self.options
        poll_seconds = options.poll_seconds
        if poll_seconds is None:
            # The Kafka reader already waits for enough records, so no polling delay is needed.
            is_kafka_source = getattr(options, "source", "").startswith(_KAFKA_SCHEME)
            poll_seconds = 0 if is_kafka_source else Run.poll_seconds
        return Run(f"{options.checkpoint}/{name}", options.follow, poll_seconds)

    def consumer(
        self, topic: Topic, group: str | None = None, run_name: str = "main"
    ) -> Consumer:
        """Build a topic consumer. The group defaults to ``--group``, then to the command name."""
        options = self.options
        group = group or self.group()
        dead_letters = self.traced(Tracer.dead_letters, self.dead_letters())
        message_counts = options.progress and MessageCounts(
            self.spark, options.progress
        )
        counters = (
            [message_counts.of_group(group, topic.name)] if message_counts else []
        )
        source = self._subscription(topic, group)
        return Consumer([source], dead_letters.append, self.run(run_name), counters)

    def group(self) -> str:
        return self.options.group or self.options.command.__name__

    def supervisor(self) -> Supervisor:
        events_dir = self.options.events
        events_table = (
            AppendTable(self.spark, events_dir, EVENT) if events_dir else None
        )
        return Supervisor(
            self.spark, events_table, Backoff(self.options.restart_seconds)
        )

    def serve(
        self, topic: str, service: Callable[..., StreamingQuery], *args: object
    ) -> None:
        """Run ``service(consumer, *args)`` under a supervisor until it terminates."""
        consumer = self.consumer(self.source(topic))
        max_restarts = self.options.restarts
        with self.supervisor() as supervisor:
            supervisor.start(
                self.group(),
                consumer,
                lambda c: service(c, *args),
                restarts=max_restarts,
            )
            supervisor.wait()

    def traced[T](self, wrap: Callable[[Tracer, T], T], sink: T) -> T:
        """Return the sink, wrapped to record delivery receipts if ``--receipts`` is set."""
        receipts_dir = getattr(self.options, "receipts", None)
        return wrap(Tracer(self.spark, receipts_dir), sink) if receipts_dir else sink

    def cleaning_stage(self) -> TextCleaner:
        spark, options = self.spark, self.options
        if not (options.abbreviations and options.stop_words):
            raise SystemExit(
                "give --abbreviations and --stop-words, or a model that carries them"
            )
        if landing.detect_format(options.abbreviations) == landing.PARQUET:
            abbreviations_df = Location(spark, options.abbreviations).read(
                schemas.ABBREVIATION_LINE
            )
        else:
            abbreviations_df = landing.read_numbered_lines(spark, options.abbreviations)
        if landing.detect_format(options.stop_words) == landing.PARQUET:
            stop_words_df = Location(spark, options.stop_words).read(schemas.STOP_WORD)
        else:
            stop_words_df = landing.read_words(spark, options.stop_words)
        log_rejected_lines(abbreviations_df)
        return TextCleaner(
            abbreviations_df,
            stop_words_df,
            stripRetweetMarker=options.strip_retweet_marker,
        )

    def cleaner(self) -> Cleaner:
        return self.cleaning_stage().cleaner

    def classifier(self) -> Classifier:
        return load_classifier(self.spark, self.options.model)

    def moderator(self) -> Moderator:
        """Build a moderator. Word lists bundled with the model take precedence over CLI options."""
        classifier = self.classifier()
        return Moderator(classifier.cleaner or self.cleaner(), classifier)

    def search(self) -> TweetSearch:
        return TweetSearch(self.options.language, self.options.look_back_seconds)

    def page_folders(self) -> dict[str, str]:
        paths = {
            forum.SUBMISSION: self.options.submissions,
            forum.COMMENT: self.options.comments,
        }
        return {kind: path for kind, path in paths.items() if path}

    def feeds(self) -> list[Feed]:
        options = self.options
        page_dirs = self.page_folders()
        if not (options.tweets or page_dirs):
            raise SystemExit(
                "give at least one of --tweets, --submissions and --comments"
            )
        if page_dirs and not options.cursors:
            raise SystemExit("forum pages need --cursors")

        feeds: list[Feed] = []
        if options.tweets:
            feeds.append(self._tweet_feed(options.tweets))
        if page_dirs:
            cursor_store = CursorStore(self.spark, options.cursors)
            catalogue = PageCatalogue(self.spark, f"{options.cursors}/_catalogue")
            failed_pages = AppendTable(
                self.spark, f"{options.dead_letters}/pages", FAILED_PAGE_SCHEMA
            )
            catalogue.update(page_dirs, failed_pages, self.unreadable_lines())
            feed_args = (options.community, options.page_size, page_dirs)
            feeds.append(ForumFeed.from_catalogue(catalogue, cursor_store, *feed_args))
        return feeds

    def _topic(self, address: str, name: str | None) -> Topic:
        if address.startswith(_KAFKA_SCHEME):
            kafka_options = dict(self.options.kafka_option)
            return KafkaTopic(
                self.spark,
                address.removeprefix(_KAFKA_SCHEME),
                name,
                options=kafka_options,
            )
        return FolderTopic(self.spark, address, name)

    def _subscription(self, topic: Topic, group: str) -> Source:
        options = self.options
        if not getattr(options, "offsets", None):
            return topic
        consumer_groups = ReaderGroups.resume(
            OffsetStore(self.spark, options.offsets),
            subscribed(self.spark, {group: topic.name}),
            topic,
            options.checkpoint,
        )
        return Subscription(consumer_groups, group, topic)

    def _tweet_feed(self, path: str) -> TweetFeed:
        if not self.options.cursors:
            return TweetFeed(self._tweets(path), self.search())
        file_log = FileLedger(self.spark, f"{self.options.cursors}/_tweet_files")
        return TweetFeed.from_new_files(
            path, file_log, self.unreadable_lines(), self.search()
        )

    def _tweets(self, path: str) -> DataFrame:
        if landing.detect_format(path) == landing.PARQUET:
            return Location(self.spark, path).read(schemas.TWEET, spread=True)
        landed_data = landing.read_json_lines(self.spark, path, schemas.TWEET)
        landed_data.report_unreadable(self.unreadable_lines())
        return landed_data.rows
