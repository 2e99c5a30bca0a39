"""CLI command handlers. Each function's name and docstring become the command name and help."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.cli.wiring import Wiring
from postsieve.functions import times
from postsieve.jobs import compaction, upkeep
from postsieve.jobs import ingest as ingest_jobs
from postsieve.jobs import replay as replay_jobs
from postsieve.jobs import train as train_jobs
from postsieve.jobs.redrive import RedriveStore
from postsieve.operators import forum
from postsieve.plans.catalog import PLANS
from postsieve.sources import landing
from postsieve.sources.files import Location
from postsieve.sources.tables import AppendTable, OverwriteTable
from postsieve.sources.topics import Topic
from postsieve.streaming import delivery, services, tweets
from postsieve.streaming.dashboards import (
    HourlyHateRate,
    TopicThroughput,
    TrendingHashtags,
)
from postsieve.streaming.deployment import start_services
from postsieve.streaming.latest import LatestPosts
from postsieve.streaming.offenders import OffenderAlerts, PostingSessions
from postsieve.streaming.replies import FlaggedReplies
from postsieve.streaming.tracing import Tracer

TUNED, PORTABLE = "tuned-linear", "portable"
TABLE_TRACKERS = {
    "alerts": OffenderAlerts,
    "sessions": PostingSessions,
    "hashtags": TrendingHashtags,
}


def ingest(use: Wiring) -> None:
    """Publish landed tweets, forum records or both to the raw topic."""
    ingest_jobs.publish(use.feeds(), use.target("raw"))


def ingest_unique_tweets(use: Wiring) -> None:
    """Deduplicate tweets as they land and publish them to the raw topic."""
    tweets_df, dlq_queries = _read_landing_stream(
        use, "tweets", use.options.tweets, schemas.TWEET
    )
    _await_queries(
        tweets.publish_unique(tweets_df, use.target("raw"), use.run(), use.search()),
        *dlq_queries,
    )


def preprocess(use: Wiring) -> None:
    """Clean posts from the raw topic and publish them to the preprocessed topic."""
    target = use.traced(Tracer.topic, use.target("preprocessed"))
    cleaner = use.moderator().cleaner if use.options.model else use.cleaner()
    use.serve("raw", services.preprocess, cleaner, target)


def classify(use: Wiring) -> None:
    """Classify posts from the preprocessed topic and publish them to the result topic."""
    target = use.traced(Tracer.topic, use.target("result"))
    use.serve("preprocessed", services.classify, use.classifier(), target)


def judge(use: Wiring) -> None:
    """Publish each raw post to the result topic with its verdict, class and probability."""
    target = use.traced(Tracer.topic, use.target("result"))
    use.serve("raw", services.judge, use.moderator(), target)


def store(use: Wiring) -> None:
    """Append posts from the result topic to the post table."""
    use.serve("result", services.store, use.traced(Tracer.table, use.table()))


def moderate(use: Wiring) -> None:
    """Clean, classify and store posts from the raw topic in a single stream."""
    table = use.traced(Tracer.table, use.table())
    use.serve("raw", services.moderate, use.moderator(), table)


def supervise(use: Wiring) -> None:
    """Run the three services concurrently, logging their events and restarting them on failure."""

    def build_consumer(name: str, topic: Topic) -> services.Consumer:
        consumer = use.consumer(topic, group=name, run_name=name)
        return replace(consumer, run=replace(consumer.run, follow=True))

    topics = (use.source("raw"), use.target("preprocessed"), use.target("result"))
    service_args = (build_consumer, topics, use.moderator(), use.table())
    with use.supervisor() as supervisor:
        start_services(supervisor, *service_args, restarts=use.options.restarts)
        if use.options.follow:
            supervisor.wait()
        else:
            supervisor.drain()


def stage(use: Wiring) -> None:
    """Apply a custom Python function to each post in a topic and publish the results."""
    options = use.options
    if options.source.rstrip("/") == options.target.rstrip("/"):
        raise SystemExit("a stage that publishes to its own source would never end")
    use.serve(
        options.topic, services.relay_code, options.code, use.target(options.topic)
    )


def moderate_sources(use: Wiring) -> None:
    """Moderate landed tweets and forum records and write them to the post table in one batch."""
    ingest_jobs.moderate(use.feeds(), use.moderator(), use.table(), use.dead_letters())


def replay(use: Wiring) -> None:
    """Publish tagged copies of all messages in a raw topic to load-test the services."""
    options = use.options
    replay_jobs.replay(
        use.source("raw"), use.target("raw"), options.copies, options.run_name
    )


def redrive(use: Wiring) -> None:
    """Republish dead letters rejected only for duplicate keys or NaN values, once each."""
    redrive_store = RedriveStore(use.spark, f"{use.options.dead_letters}/redrive")
    redrive_store.run(use.dead_letters().read(), use.target(None))


def mirror(use: Wiring) -> None:
    """Replicate all topics to the target, recording batch reports and read failures."""
    reports = AppendTable(
        use.spark, f"{use.options.output}/reports", delivery.BATCH_REPORT
    )
    failures = AppendTable(
        use.spark, f"{use.options.output}/failures", delivery.FAILURE
    )
    source_df = use.source(None).stream()
    delivery.mirror(source_df, use.target(None), failures, use.run(), reports.append)


def train(use: Wiring) -> None:
    """Train a model on labelled posts and save it in a new folder."""
    spark, options = use.spark, use.options
    labelled_df = Location(spark, options.labelled).read(
        schemas.LABELLED_POST, spread=True
    )
    quarantine = options.set_aside and AppendTable(
        spark, options.set_aside, schemas.LABELLED_POST
    )
    if options.family == PORTABLE:
        train_jobs.train_portable(
            labelled_df, use.cleaning_stage(), options.model, quarantine
        )
        return
    examples = train_jobs.prepare_training_data(labelled_df, use.cleaner(), quarantine)
    if options.family == TUNED:
        train_jobs.tune(examples, options.model)
    else:
        train_jobs.train_and_test(
            examples, train_jobs.TRAINERS[options.family], options.model
        )


def rescore(use: Wiring) -> None:
    """Clean and reclassify all stored posts and write the results to a separate table."""
    rescored_df = upkeep.rescored(use.table().read(), use.moderator())
    OverwriteTable(use.spark, use.options.output, schemas.STORED_POST).replace(
        rescored_df
    )


def backfill(use: Wiring) -> None:
    """Backfill posts from the raw topic whose links are missing from the post table."""
    table = use.table()
    upkeep.backfill(use.source("raw"), table.read(), use.moderator(), table)


def compact(use: Wiring) -> None:
    """Compact a file-based table's small files into a few files per day."""
    table = use.table()
    if not isinstance(table, AppendTable):
        raise SystemExit("only a table in a folder has files to merge")
    compaction.compact(table, use.options.max_rows)


def publish_verdicts(use: Wiring) -> None:
    """Write the verdict table for analysts, overwriting only the affected day partitions."""
    posts_df = use.table().read()
    if use.options.day:
        posts_df = posts_df.filter(
            times.is_on_day("injected_to_db_at", use.options.day)
        )
    target = OverwriteTable(
        use.spark, use.options.output, upkeep.VERDICT_SCHEMA, partition_by="day"
    )
    target.replace(upkeep.build_verdict_table(posts_df))


def rebuild_topic(use: Wiring) -> None:
    """Rebuild a result topic from the post table."""
    upkeep.rebuild_topic(use.table().read(), use.target("result"))


def track_throughput(use: Wiring) -> None:
    """Maintain a table of message and byte counts per topic and minute."""
    tracker = TopicThroughput(use.spark, use.options.output)
    _await_queries(tracker.follow(use.source(None).stream(), use.run()))


def track_hate_rate(use: Wiring) -> None:
    """Classify posts from the raw topic and maintain a table of hourly hate-speech counts."""
    tracker = HourlyHateRate(use.spark, use.options.output)
    use.serve("raw", tracker.follow, use.moderator())


def track_latest(use: Wiring) -> None:
    """Maintain a table of each post's latest version across the post table and result topic."""
    tracker = LatestPosts(use.spark, use.options.output)
    tracker.start_from(use.table().read())
    use.serve("result", tracker.follow)


def track_table(use: Wiring) -> None:
    """Track offender alerts, posting sessions or trending hashtags from a file-based post table."""
    tracker = TABLE_TRACKERS[use.options.tracker](use.spark, use.options.output)
    posts_df = Location(use.spark, use.options.table).stream(schemas.STORED_POST)
    _await_queries(tracker.follow(posts_df, use.run()))


def track_replies(use: Wiring) -> None:
    """Stream landed pages to maintain a table of hateful replies from each thread's first day."""
    page_streams, dlq_queries = {}, []
    for kind, path in use.page_folders().items():
        page_streams[kind], queries = _read_landing_stream(
            use, kind, path, forum.PAGE_SCHEMAS[kind]
        )
        dlq_queries += queries
    tracker = FlaggedReplies(use.spark, use.options.output)
    _await_queries(
        tracker.follow(page_streams, use.moderator(), use.run()), *dlq_queries
    )


def run(use: Wiring) -> None:
    """Run a predefined job or report on a folder of tables."""
    result_df = PLANS[use.options.plan](use.spark, use.options.data)
    if use.options.output:
        result_df.write.parquet(use.options.output)
    else:
        result_df.show(truncate=60)


def _read_landing_stream(
    use: Wiring, name: str, path: str, schema: StructType
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return the landed row stream and, for JSON Lines, a dead-letter query for corrupt records."""
    landed_data = landing.LandedData(landing.stream_files(use.spark, path, schema))
    if landing.detect_format(path) == landing.PARQUET:
        return landed_data.rows, []
    dlq_run = use.run(f"unreadable-{name}")
    return landed_data.rows, [
        dlq_run.start(landed_data.unreadable, use.unreadable_lines().append)
    ]


def _await_queries(*queries: StreamingQuery) -> None:
    for query in queries:
        query.awaitTermination()
