"""Append-only message topics backed by Kafka or a directory of Parquet files."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from itertools import batched, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.operators import posts, records
from postsieve.operators.codecs import JSON, Codec
from postsieve.operators.frames import create_local_df
from postsieve.sources.files import Location
from postsieve.sources.tables import AppendTable

# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_MAX_LONG = 2**63 - 1
# Predicate pushdown limits: total partitions, and distinct lower bounds per topic.
_MAX_PUSHED_PARTITIONS = 10_000
_MAX_PUSHED_BOUNDS = 32


class Source(ABC):
    """A streaming source of ``schemas.TOPIC_RECORD`` records for a service."""

    codec: Codec

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of incoming records."""

    def acknowledge(self, processed_df: DataFrame) -> None:
        """Acknowledge records whose output has been written. Not required for checkpointing."""


class Topic(Source):
    """A source of topic records that also accepts ``key, value, headers`` rows for writing.

    If ``name`` is None, it covers all topics in the backend and each row must include ``topic``.
    """

    def __init__(self, name: str | None, codec: Codec):
        self.name = name
        self.codec = codec

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def stream(self, start_offsets: DataFrame | None = None) -> DataFrame:
        """Stream incoming records. A new stream seeks to ``start_offsets`` (``topic, partition_id,
        start_offset``); it returns all records from there on and may include earlier ones.
        """

    @abstractmethod
    def extents(self, known: DataFrame | None = None) -> DataFrame:
        """Return ``topic, partition_id, first_offset, end_offset`` for each partition.
        Partitions listed in ``known`` (``topic, partition_id``) may be omitted."""

    @abstractmethod
    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        """Append encoded records."""

    def publish(self, posts_df: DataFrame, batch_key: str | None = None) -> None:
        """Add this topic's arrival timestamp to the posts, then encode and append them."""
        self.append(
            records.encode(
                posts.with_stage_timestamps(posts_df, self.name), self.codec
            ),
            batch_key,
        )

    def messages(self) -> DataFrame:
        """Read the topic and decode each payload into a ``message`` column."""
        return records.with_message(self.read(), self.codec)

    def usable_posts(self) -> DataFrame:
        """Return a posts DataFrame of the records that pass service validation."""
        return records.usable(records.validate_records(self.read(), self.codec))

    def _addressed(self, df: DataFrame) -> DataFrame:
        return df if self.name is None else df.withColumn("topic", F.lit(self.name))


class FolderTopic(Topic):
    """A Parquet-backed topic with exactly-once appends. Streams start from the beginning.

    Concurrent producers are supported, but their batches may be committed out of offset order.
    Streams track files rather than offsets, so they still read every batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str | None, codec: Codec = JSON
    ):
        super().__init__(name, codec)
        self._table = AppendTable(spark, path, schemas.TOPIC_RECORD)
        self._last_claim: int | None = None

    def read(self) -> DataFrame:
        location = self._table.location
        if not location.exists():
            return self._table.read()
        return self._own(location.read(schemas.TOPIC_RECORD, spread=True))

    def stream(self, start_offsets: DataFrame | None = None) -> DataFrame:
        self._table.location.create()
        df = self._own(self._table.location.stream(schemas.TOPIC_RECORD, spread=True))
        return (
            df
            if start_offsets is None
            else df.filter(_start_offset_filter(self._own(start_offsets)))
        )

    def extents(self, known: DataFrame | None = None) -> DataFrame:
        records_df = self._own(self._table.read())
        if known is not None:
            skipped_partitions_df = known.withColumn("start_offset", F.lit(_MAX_LONG))
            records_df = records_df.filter(_start_offset_filter(skipped_partitions_df))
        return records_df.groupBy("topic", "partition_id").agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
        )

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        """Append a batch within its own reserved offset range, one topic partition per task."""
        if batch_key and self._table.has_batch(batch_key):
            return
        first_offset = self._claim_range() * _ROWS_PER_TASK
        records_df = self._addressed(rows).select(
            "topic",
            F.spark_partition_id().alias("partition_id"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK + first_offset).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("produced_at"),
            "key",
            "value",
            "headers",
        )
        self._table.append(records_df, batch_key)

    def _claim_range(self) -> int:
        """Reserve a range ID higher than any producer has used, even for since-deleted batches."""
        location = self._table.location
        claims_dir = location / "_claims"
        if self._last_claim is None:
            self._last_claim = max(
                map(int, claims_dir.children()), default=location.entry_count() - 1
            )
        for range_id in count(self._last_claim + 1):
            # Add a placeholder entry, since a rename cannot overwrite a non-empty directory.
            if claims_dir.commit(
                str(range_id),
                lambda path: Location(location.spark, f"{path}/x").create(),
            ):
                self._last_claim = range_id
                return range_id

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.name is None else df.filter(F.col("topic") == self.name)


class KafkaTopic(Topic):
    """A topic accessed through Spark's Kafka connector, with at-least-once appends.

    A new stream starts at the given offsets, or at the latest ones by default. A micro-batch is
    triggered once 100 records are available or 2 seconds have passed, and its size is capped when
    processing a backlog. ``options`` are passed to the connector and override these defaults.
    """

    STREAM_DEFAULTS = {
        "startingOffsets": "latest",
        "minOffsetsPerTrigger": "100",
        "maxTriggerDelay": "2s",
        "maxOffsetsPerTrigger": "5000000",
    }

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str | None,
        codec: Codec = JSON,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(name, codec)
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def reader_options(
        self, streaming: bool, start_offsets: DataFrame | None = None
    ) -> dict[str, str]:
        """Build the connector options for a streaming read or a batch read of the whole topic."""
        subscription = (
            {"subscribePattern": ".*"}
            if self.name is None
            else {"subscribe": self.name}
        )
        defaults = (
            self.STREAM_DEFAULTS if streaming else {"startingOffsets": "earliest"}
        )
        offsets: dict[str, dict[int, int]] = {}
        # The connector requires offsets for exactly the partitions that exist on the broker.
        for row in (
            [] if start_offsets is None else self._seekable(start_offsets).collect()
        ):
            offsets.setdefault(row.topic, {})[row.partition_id] = row.start_offset
        seek_options = (
            {"startingOffsets": json.dumps(offsets, sort_keys=True)} if offsets else {}
        )
        return {
            **subscription,
            "includeHeaders": "true",
            **defaults,
            **self._options,
            **seek_options,
        }

    def read(self) -> DataFrame:
        reader = self._spark.read.format("kafka").options(**self.reader_options(False))
        return from_kafka(reader.load())

    def stream(self, start_offsets: DataFrame | None = None) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(
            **self.reader_options(True, start_offsets)
        )
        return from_kafka(reader.load())

    def extents(self, known: DataFrame | None = None) -> DataFrame:
        schema = "topic string, partition_id long, first_offset long, end_offset long"
        return create_local_df(self._spark, self.ask_broker(), schema)

    def ask_broker(self) -> list[tuple[str, int, int, int]]:
        """Fetch partition offset ranges with the connector's Kafka client, reading no records."""
        jvm, prefix = self._spark._jvm, "kafka."
        kafka = jvm.org.apache.kafka
        properties = jvm.java.util.Properties()
        for name in (name for name in self._options if name.startswith(prefix)):
            properties.setProperty(name.removeprefix(prefix), self._options[name])
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(properties, deserializer, deserializer)
        ) as client:
            partitions = [
                kafka.common.TopicPartition(name, partition_info.partition())
                for name in (client.listTopics() if self.name is None else [self.name])
                for partition_info in client.partitionsFor(name)
            ]
            first_offsets = client.beginningOffsets(partitions)
            end_offsets = client.endOffsets(partitions)
            return [
                (tp.topic(), tp.partition(), first_offsets[tp], end_offsets[tp])
                for tp in partitions
            ]

    def _seekable(self, start_offsets: DataFrame) -> DataFrame:
        """Reset missing or expired start offsets to the earliest available offset."""
        offsets_df = self.extents().join(
            start_offsets, ["topic", "partition_id"], "left"
        )
        return offsets_df.withColumn(
            "start_offset", F.greatest("start_offset", "first_offset")
        )

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        to_kafka(self._addressed(rows)).write.format("kafka").options(
            **self._options
        ).save()


def _start_offset_filter(start_offsets: DataFrame) -> Column:
    """Build a best-effort pushdown predicate that skips only records before the start offsets."""
    top_offsets = start_offsets.orderBy(F.desc("start_offset")).take(
        _MAX_PUSHED_PARTITIONS
    )
    is_before_start = F.lit(False)
    for topic in {row.topic for row in top_offsets}:
        topic_offsets = [row for row in top_offsets if row.topic == topic]
        conditions = (
            f"partition_id IN ({', '.join(str(row.partition_id) for row in bucket)})"
            f" AND msg_offset < {bucket[-1].start_offset}"
            for bucket in batched(
                topic_offsets, math.ceil(len(topic_offsets) / _MAX_PUSHED_BOUNDS)
            )
        )
        is_before_start |= (F.col("topic") == topic) & F.expr(" OR ".join(conditions))
    return ~is_before_start


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records.

    ``transport_error`` is always null because the connector retries failed reads.
    """
    headers = F.col("headers")
    # Kafka allows duplicate header keys; keep the first occurrence.
    unique_headers = F.filter(
        headers, lambda x, i: F.array_position(headers["key"], x["key"]) == i + 1
    )
    return df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("produced_at"),
        F.col("key").cast("string"),
        "value",
        F.map_from_entries(unique_headers).cast("map<string,string>").alias("headers"),
        F.lit(None).cast("string").alias("transport_error"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert encoded records to the Kafka connector's write schema."""
    headers = F.map_entries(F.col("headers").cast("map<string,binary>"))
    return df.select("topic", "key", "value", headers.alias("headers"))
