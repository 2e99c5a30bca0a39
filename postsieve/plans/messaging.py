"""Topic-level plans: record validation, serialization, consumer groups and traffic metrics."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents
from postsieve.jobs import upkeep
from postsieve.jobs.redrive import RedriveStore
from postsieve.operators import codecs, posts, records
from postsieve.operators.frames import union_all
from postsieve.operators.python_stages import (
    FAILED_POST_SCHEMA,
    OUTPUT_HEADER,
    REASON_RAISED,
)
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.reports import topics
from postsieve.sources.files import Location
from postsieve.sources.topics import FolderTopic
from postsieve.streaming import delivery, services
from postsieve.streaming.counting import MessageCounts
from postsieve.streaming.groups import START, START_OFFSETS, ReaderGroups, start_offsets

_ADDRESS = re.compile(r"https?://([a-z0-9.-]+)", re.ASCII | re.IGNORECASE)
_DELIVERY = schemas.struct(
    group_id=schemas.STRING,
    topic=schemas.STRING,
    partition_id=schemas.LONG,
    msg_offset=schemas.LONG,
    value_bytes=schemas.LONG,
)


def route_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all topic records to a valid or dead-letter table and return each with its reason."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "route-errors")
    valid_table = workspace.table("usable", schemas.TOPIC_RECORD)
    dead_letters = workspace.dead_letters()
    delivery.route(
        data.topic(None), valid_table, dead_letters, workspace.run()
    ).awaitTermination()
    return union_all([valid_table.read(), dead_letters.read()]).select(
        *posts.POSITION_COLUMNS, "reason"
    )


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish repairable dead letters and return the outcome for each dead letter."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "redrive")
    workspace.consumer("letters", data.topic(None)).start(
        lambda batch, key: None
    ).awaitTermination()
    redrive = RedriveStore(spark, workspace.path("redrive"))
    target = FolderTopic(spark, workspace.path("topics"), None)
    redrive.run(workspace.dead_letters().read(), target)
    published_df = records.decode(
        target.read().select("topic", *records.source_position(), "value")
    )
    return (
        redrive.outcomes()
        .join(published_df, list(posts.POSITION_COLUMNS), "left")
        .select(
            *(*posts.POSITION_COLUMNS, "reason", "reason_after"),
            *("link", "text", "preprocessed_text", "extras", "rest"),
        )
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all records into typed columns, keeping unknown keys and flagging corrupt payloads."""
    return records.decode(Dataset(spark, data_dir).topic(None).read())


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the result topic from the stored table and read the messages back."""
    target = Workspace.anew(spark, "encode").topic("result")
    upkeep.rebuild_topic(
        Dataset(spark, data_dir).table("stored_posts", spread=True), target
    )
    return target.messages().select(
        F.col("value").cast("string").alias("message"),
        F.size(documents.fields("message")).alias("key_count"),
        *documents.string_columns(
            "message", "link", "text", "created_at", "injected_to_result_at"
        ),
        documents.restore_escaped_values(
            F.to_json(documents.member("message", posts.VERDICT_FIELD))
        ).alias("verdict"),
        documents.object_text("message", "extras"),
    )


def resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its committed offsets and return the delivered records."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "resume")
    groups = _resume_reader_groups(data, workspace)
    deliveries = workspace.table("deliveries", _DELIVERY)
    size_col = records.value_bytes().alias("value_bytes")
    stream_df = groups.seek(data.topic(None)).select(*posts.POSITION_COLUMNS, size_col)
    groups.deliver(stream_df, deliveries.append, workspace.run()).awaitTermination()
    return deliveries.read()


def stream_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer group's messages while it catches up and return the progress log."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "group-counts")
    groups = _resume_reader_groups(data, workspace)
    counts = MessageCounts(spark, workspace.path("progress"))
    counter = counts.of_subscriptions(groups.subscriptions.table)
    stream_df = groups.seek(data.topic(None)).select(
        *posts.POSITION_COLUMNS, "transport_error"
    )
    groups.deliver(
        stream_df, lambda batch, key: None, workspace.run(), [counter]
    ).awaitTermination()
    return counts.read()


def reader_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each consumer group's starting offset per partition and read the offsets back."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "start-offsets")
    committed_df = data.table("group_offsets")
    subscriptions_df = committed_df.select("group_id", "topic").distinct()
    location = Location(spark, workspace.path("checkpoints")) / START_OFFSETS
    start_offsets(
        subscriptions_df, committed_df, data.topic(None).extents()
    ).write.parquet(location.path)
    return location.read(START)


def custom_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom stage on the raw stream; this example publishes one message per line of text."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "custom-stage")
    consumer = workspace.consumer("lines", data.topic("raw"))
    target = workspace.topic("lines")
    services.relay(consumer, _split_lines, target).awaitTermination()
    return target.messages().select(
        *records.source_position(),
        documents.member("message", "line_no").cast("int").alias("line_no"),
        *documents.string_columns("message", "text", "link"),
    )


def python_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python function to each raw post; this example publishes one copy per URL in it."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "python-stage")
    target = workspace.topic("raw")
    dead_letters = workspace.table("dead_letters", FAILED_POST_SCHEMA)
    consumer = services.Consumer(
        [data.topic("raw")], dead_letters.append, workspace.run()
    )
    services.relay_code(consumer, _copy_post_per_url, target).awaitTermination()
    output_no_col = F.col("headers")[OUTPUT_HEADER].cast("int").alias("output_no")
    published_df = target.read().select(
        "topic", *records.source_position(), output_no_col, "value"
    )
    failed_df = (
        dead_letters.read()
        .filter(F.col("reason") == REASON_RAISED)
        .withColumn("output_no", F.lit(0))
    )
    return union_all(
        [records.decode(published_df, keep=["output_no"]), failed_df]
    ).select(
        *(
            "partition_id",
            "msg_offset",
            "output_no",
            (F.col("output_no") == 0).alias("failed"),
        ),
        *("link", "extras", "rest"),
    )


def custom_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip raw posts through a topic that uses a custom codec (CSV)."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "custom-codec")
    field_names = ["author", "link", "text", "created_at", "injected_to_raw_at"]
    target = FolderTopic(
        spark, workspace.path("raw_csv"), "raw_csv", codecs.csv(field_names)
    )
    target.append(records.encode(data.topic("raw").usable_posts(), target.codec))
    decoded_df = target.messages()
    return decoded_df.select(
        [
            posts.typed_field(decoded_df, schemas.STORED_POST[name])
            for name in field_names
        ]
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror all topics to a second location and aggregate the batch delivery reports by topic."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "mirror")
    reports = workspace.table("reports", delivery.BATCH_REPORT)
    delivery.mirror(
        source=data.stream("topic_records"),
        target=FolderTopic(spark, workspace.path("topics"), None),
        failure_log=workspace.table("failures", delivery.FAILURE),
        run=workspace.run(),
        on_report=reports.append,
    )
    totals = [
        F.sum(name).alias(name) for name in ("delivered", "delivered_bytes", "failed")
    ]
    return reports.read().groupBy("topic").agg(*totals, F.count("*").alias("batches"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition, in records, bytes and time."""
    data = Dataset(spark, data_dir)
    return topics.consumer_lag(data.table("topic_records"), data.table("group_offsets"))


def retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's unread records that are past 7-day retention or expire within a day."""
    data = Dataset(spark, data_dir)
    return topics.retention_risk(
        data.table("topic_records"), data.table("group_offsets")
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure traffic skew across each topic's partitions."""
    return topics.partition_balance(Dataset(spark, data_dir).table("topic_records"))


def dead_letter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily dead-letter rate by topic and rejection reason."""
    return topics.dead_letter_trend(
        records.validate_records(Dataset(spark, data_dir).topic(None).read())
    )


def count_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of every 100th message per topic and the time elapsed between them."""
    return topics.progress_log(Dataset(spark, data_dir).table("topic_records"))


def topic_one_minute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's running totals and exponentially weighted rates for each minute."""
    return topics.one_minute_rate(Dataset(spark, data_dir).table("topic_records"))


def _resume_reader_groups(data: Dataset, workspace: Workspace) -> ReaderGroups:
    offsets = workspace.offsets(data.table("group_offsets"))
    subscriptions_df = (
        data.table("group_offsets").select("group_id", "topic").distinct()
    )
    return ReaderGroups.resume(
        offsets, subscriptions_df, data.topic(None), workspace.path("checkpoints")
    )


def _copy_post_per_url(post: dict) -> list[dict]:
    if not isinstance(post.get("author"), str):
        raise ValueError("the post has no author")
    return [
        post | {"shared_host": host.lower()} for host in _ADDRESS.findall(post["text"])
    ]


def _split_lines(batch: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(
        F.split(posts.string_field(batch, "text"), "\n")
    ).alias("line_no", "text")
    normalized_cols = {
        "line_no": F.col("line_no") + 1,
        "text": F.btrim("text", F.lit(" \t\r")),
    }
    return (
        batch.select("*", exploded_lines)
        .withColumns(normalized_cols)
        .filter(F.col("text") != "")
    )
