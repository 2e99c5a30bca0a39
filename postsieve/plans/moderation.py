"""Plans that run the moderation services, individually or end to end, and maintain their table."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.functions import documents
from postsieve.jobs import ingest, replay, upkeep
from postsieve.jobs.ingest import TweetFeed
from postsieve.operators import records, stored
from postsieve.operators.frames import create_local_df
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.reports import latency
from postsieve.session import is_local
from postsieve.sources.database import SqlTable, embedded_database
from postsieve.sources.tables import OverwriteTable
from postsieve.sources.topics import Source, Topic
from postsieve.streaming import services
from postsieve.streaming.deployment import SERVICE_GROUPS
from postsieve.streaming.groups import ReaderGroups, Subscription, subscribed
from postsieve.streaming.latest import LatestPosts
from postsieve.streaming.tracing import Tracer

# Spark config keys for the target database and table of ``materialize_to_sql``.
JDBC_URL = "spark.postsieve.jdbc.url"
JDBC_TABLE = "spark.postsieve.jdbc.table"


def preprocess_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing service on the raw topic and return the published messages."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "preprocess")
    consumer = workspace.consumer("preprocess", data.topic("raw"))
    target = workspace.topic("preprocessed")
    services.preprocess(consumer, data.cleaner(), target).awaitTermination()
    return target.messages().select(
        *records.source_position(),
        *documents.string_columns("message", "link", "text", "preprocessed_text"),
        *documents.string_columns("message", "injected_to_preprocessed_at"),
    )


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classification service on the preprocessed topic and return the published messages."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "classify")
    consumer = workspace.consumer("classify", data.topic("preprocessed"))
    target = workspace.topic("result")
    services.classify(consumer, data.model(), target).awaitTermination()
    return target.messages().select(
        *records.source_position(),
        *documents.string_columns("message", "link", "preprocessed_text"),
        documents.boolean("message", "is_hate_speech").alias("is_hate_speech"),
        *documents.string_columns("message", "injected_to_result_at"),
    )


def materialize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the storage service on the result topic and return the output table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "store")
    services.store(
        workspace.consumer("store", data.topic("result")), workspace.table()
    ).awaitTermination()
    return workspace.table().read()


def materialize_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the storage service against a SQL database and read the table back.

    The database is configured by ``spark.postsieve.jdbc.url``. If it is unset, a local session
    falls back to an embedded Derby database, which is not accessible from other processes.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "store-sql")
    url = spark.conf.get(JDBC_URL, None)
    if url is None and not is_local(spark):
        raise RuntimeError(f"set {JDBC_URL} to a database that all executors can reach")
    url = url or embedded_database(spark, workspace.folder)
    table = SqlTable(spark, url, spark.conf.get(JDBC_TABLE, "posts"))
    table.create()
    services.store(
        workspace.consumer("store", data.topic("result")), table
    ).awaitTermination()
    return table.read()


def moderate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, classify and store the raw topic in one streaming query and return the table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "moderate")
    consumer = workspace.consumer("moderate", data.topic("raw"))
    services.moderate(consumer, data.moderator(), workspace.table()).awaitTermination()
    return workspace.table().read()


def moderate_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog of all three topics through the three services and return the table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "moderate-staged")
    return _drain_services(
        data, workspace, {name: data.topic(name) for name in SERVICE_GROUPS.values()}
    )


def restart_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the three services from their committed offsets and return the inserted rows."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "restart")
    offsets = workspace.offsets(data.table("group_offsets"))
    subscriptions_df = subscribed(spark, SERVICE_GROUPS)
    groups = ReaderGroups.resume(
        offsets, subscriptions_df, data.topic(None), workspace.path("checkpoints")
    )
    backlog = {
        topic_name: Subscription(groups, group_id, data.topic(topic_name))
        for group_id, topic_name in SERVICE_GROUPS.items()
    }
    return _drain_services(data, workspace, backlog)


def trace_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw topic through the three services and return a trace record per post and hop."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "trace")
    tracer = Tracer(spark, workspace.path("trace"))
    cleaner = data.cleaner()
    model = data.model()
    preprocessed_topic, result_topic = (
        tracer.topic(workspace.topic(name)) for name in ("preprocessed", "result")
    )
    dead_letters = tracer.dead_letters(workspace.dead_letters())
    raw_consumer = replace(
        workspace.consumer("raw", data.topic("raw")), on_error=dead_letters.append
    )
    services.preprocess(raw_consumer, cleaner, preprocessed_topic).awaitTermination()
    services.classify(
        workspace.consumer("preprocessed", preprocessed_topic), model, result_topic
    ).awaitTermination()
    services.store(
        workspace.consumer("result", result_topic), tracer.table(workspace.table())
    ).awaitTermination()
    return tracer.receipts.read()


def moderate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate landed tweets and forum pages in one batch run and return the output table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "moderate-sources")
    feeds = [
        TweetFeed(data.table("tweets", spread=True)),
        workspace.forum_feed(data.pages(spread=True), data.table("fetch_cursors")),
    ]
    ingest.moderate(
        feeds, data.moderator(), workspace.table(), workspace.dead_letters()
    )
    return workspace.table().read()


def replay_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic twice as run ``r1`` and read the copies back."""
    target = Workspace.anew(spark, "replay").topic("raw")
    replay.replay(
        Dataset(spark, data_dir).topic("raw"), target, copies=2, run_name="r1"
    )
    return target.messages().select(
        *records.source_position(),
        F.col("headers")[replay.COPY_HEADER].cast("int").alias("copy_no"),
        *documents.string_columns("message", "text", "link", "created_at"),
        documents.object_text("message", "extras"),
        *documents.string_columns("message", "injected_to_raw_at"),
    )


def replay_and_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic into the three running services and report measured latency per hop."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "load-run")
    cleaner, model = data.cleaner(), data.model()
    raw_topic, preprocessed_topic, result_topic = map(
        workspace.topic, SERVICE_GROUPS.values()
    )

    def create_polling_consumer(topic: Topic) -> services.Consumer:
        consumer = workspace.consumer(topic.name, topic)
        return replace(
            consumer, run=replace(consumer.run, follow=True, poll_seconds=0.05)
        )

    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        queries = [
            stop_on_exit(
                services.preprocess(
                    create_polling_consumer(raw_topic), cleaner, preprocessed_topic
                )
            ),
            stop_on_exit(
                services.classify(
                    create_polling_consumer(preprocessed_topic), model, result_topic
                )
            ),
            stop_on_exit(
                services.store(create_polling_consumer(result_topic), workspace.table())
            ),
        ]
        replay.replay(data.topic("raw"), raw_topic, run_name="r1")
        for query in queries:
            query.processAllAvailable()
    latency_df = latency.stage_latency(workspace.table().read())
    hops_df = create_local_df(
        spark, [(hop,) for hop in stored.HOPS_AND_TOTAL], "hop string"
    )
    return hops_df.join(latency_df, "hop", "left").select(
        "hop",
        F.zeroifnull("posts").alias("posts"),
        "mean_ms",
        "p50_ms",
        "p95_ms",
        "p99_ms",
    )


def rescore_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclean and reclassify the stored posts, then write and return the corrected table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "rescore")
    target = OverwriteTable(spark, workspace.path("posts"), schemas.STORED_POST)
    target.replace(
        upkeep.rescored(data.table("stored_posts", spread=True), data.moderator())
    )
    return target.read()


def backfill_missing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing raw posts, matched by link, into a copy of the table and return them."""
    data = Dataset(spark, data_dir)
    table = Workspace.open(spark, "backfill").table()
    table.append(data.table("stored_posts"), "initial")
    backfilled_df = upkeep.backfill(
        data.topic("raw"), table.read(), data.moderator(), table
    )
    return backfilled_df.select(
        *("link", "partition_id", "msg_offset"),
        *("author", "text", "preprocessed_text", "extras", "created_at"),
    )


def upsert_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the result topic into the stored posts, keeping the latest row per link."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "latest-posts")
    latest = LatestPosts(spark, workspace.path("latest_posts"))
    latest.start_from(data.table("stored_posts", spread=True))
    latest.follow(workspace.consumer("latest", data.topic("result"))).awaitTermination()
    return latest.read()


def publish_verdict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the verdict table for analysts, partitioned by day, and return it."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "verdicts")
    target = OverwriteTable(
        spark, workspace.path("verdicts"), upkeep.VERDICT_SCHEMA, partition_by="day"
    )
    target.replace(upkeep.build_verdict_table(data.table("stored_posts")))
    return target.read()


def _drain_services(
    data: Dataset, workspace: Workspace, backlog: Mapping[str, Source]
) -> DataFrame:
    """Run the services in order, each consuming its topic's ``backlog`` and new upstream output."""

    def create_consumer(topic_name: str) -> services.Consumer:
        backlog_sources = [backlog[topic_name]] if topic_name in backlog else []
        return workspace.consumer(
            topic_name, workspace.topic(topic_name), *backlog_sources
        )

    cleaner, model = data.cleaner(), data.model()
    services.preprocess(
        create_consumer("raw"), cleaner, workspace.topic("preprocessed")
    ).awaitTermination()
    services.classify(
        create_consumer("preprocessed"), model, workspace.topic("result")
    ).awaitTermination()
    services.store(create_consumer("result"), workspace.table()).awaitTermination()
    return workspace.table().read()
