"""Consumer groups that read a topic independently and track progress in an offset table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.operators.codecs import Codec
from postsieve.operators.frames import Lookup, create_local_df, union_all
from postsieve.sources.files import Location
from postsieve.sources.tables import KeyedTable, make_column_reducer
from postsieve.sources.topics import Source, Topic
from postsieve.streaming.counting import BatchCounter, tallied
from postsieve.streaming.runs import BatchHandler, Run

START = schemas.struct(
    group_id=schemas.STRING,
    topic=schemas.STRING,
    partition_id=schemas.LONG,
    start_rule=schemas.STRING,
    start_offset=schemas.LONG,
    end_offset=schemas.LONG,
)
# Directory next to a consumer's checkpoints that stores its starting offsets (``START`` rows).
START_OFFSETS = "start-positions"

_PARTITION = ["topic", "partition_id"]
_READER = ["group_id", *_PARTITION]


def reads_from_start() -> Column:
    """Return whether a group's offset reset policy is earliest (as for replays), not latest."""
    return F.col("group_id").startswith("multiplier")


def subscribed(spark: SparkSession, topic_by_group: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of subscriptions with columns ``group_id, topic``."""
    return create_local_df(
        spark, topic_by_group.items(), "group_id string, topic string"
    )


class OffsetStore(KeyedTable):
    """Stores the next offset to read per consumer group and partition. Offsets never decrease."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schemas.GROUP_OFFSET,
            _READER,
            make_column_reducer(next_offset=F.max),
        )


def start_offsets(
    subscriptions: DataFrame, committed: DataFrame, offset_ranges: DataFrame
) -> DataFrame:
    """Return each subscription's starting offset in every known partition, as ``START`` rows.

    The rule is ``committed`` if the group has a committed offset, else ``earliest`` or ``latest``.
    A partition that appears only in the committed offsets is treated as empty.
    """
    by_partition = union_all([offset_ranges, committed.select(_PARTITION)]).groupBy(
        _PARTITION
    )
    bounds = by_partition.agg(
        *(
            F.zeroifnull(F.max(name)).alias(name)
            for name in ("first_offset", "end_offset")
        )
    )
    reset_policy = F.when(reads_from_start(), "earliest").otherwise("latest")
    reset_offset = F.when(reads_from_start(), F.col("first_offset")).otherwise(
        F.col("end_offset")
    )
    start_rule = F.when(F.isnotnull("next_offset"), "committed").otherwise(reset_policy)
    start_offset = F.coalesce("next_offset", reset_offset)
    assignments = subscriptions.join(bounds, "topic").join(committed, _READER, "left")
    return assignments.withColumns(
        {"start_rule": start_rule, "start_offset": start_offset}
    ).select(START.names)


@dataclass(frozen=True)
class ReaderGroups:
    """Consumer group subscriptions (``group_id, topic``) and their starting offsets, ``starts``."""

    offsets: OffsetStore
    subscriptions: Lookup
    starts: Lookup

    @classmethod
    def resume(
        cls,
        offsets: OffsetStore,
        subscriptions: DataFrame,
        topics: Topic,
        state_dir: str,
    ) -> "ReaderGroups":
        """Resume from committed offsets, querying ``topics`` only for partitions that lack one.

        Starting offsets are resolved once and persisted in ``state_dir``, which should be next to
        the stream checkpoints. After that, the checkpoints alone determine what has been read.
        """

        def write_start_offsets(path: str) -> None:
            committed = offsets.read().join(
                subscriptions, ["group_id", "topic"], "semi"
            )
            partitions = committed.select(_PARTITION).distinct()
            uncommitted = subscriptions.join(partitions, "topic").join(
                committed, _READER, "anti"
            )
            offset_ranges = topics.extents(
                known=partitions.join(uncommitted, _PARTITION, "anti")
            )
            start_offsets(subscriptions, committed, offset_ranges).drop(
                "end_offset"
            ).write.parquet(path)

        location = Location(subscriptions.sparkSession, state_dir)
        location.commit(START_OFFSETS, write_start_offsets)
        start_offsets_df = (
            (location / START_OFFSETS).read(START).select(*_READER, "start_offset")
        )
        return cls(offsets, Lookup.of(subscriptions), Lookup.of(start_offsets_df))

    def seek(self, topics: Topic, group_id: str | None = None) -> DataFrame:
        """Return a stream that skips records read by ``group_id``, or by all groups if omitted."""
        start_offsets_df = self.starts.table
        subscriptions = self.subscriptions.table
        subscriptions = (
            subscriptions
            if group_id is None
            else subscriptions.filter(F.col("group_id") == group_id)
        )
        partitions = start_offsets_df.select(_PARTITION).distinct()
        assignments = subscriptions.join(partitions, "topic").join(
            start_offsets_df, _READER, "left"
        )
        min_offset = F.min(F.zeroifnull("start_offset")).alias("start_offset")
        return topics.stream(assignments.groupBy(_PARTITION).agg(min_offset))

    def unread(self, group_records: DataFrame) -> DataFrame:
        """Return the records not yet read by the group in their ``group_id`` column."""
        is_unread = F.isnull("start_offset") | (
            F.col("msg_offset") >= F.col("start_offset")
        )
        joined_df = self.starts.join(group_records, _READER, "msg_offset", "left")
        return joined_df.filter(is_unread).select(group_records.columns)

    def commit(self, delivered_df: DataFrame) -> None:
        """Commit the offsets after the delivered records, plus those of fully skipped partitions."""
        next_offsets = delivered_df.groupBy(_READER).agg(F.max("msg_offset") + 1)
        self.offsets.merge(
            next_offsets.union(self.starts.table).toDF(*schemas.GROUP_OFFSET.names)
        )

    def deliver(
        self,
        stream: DataFrame,
        on_records: BatchHandler,
        run: Run,
        counters: Sequence[BatchCounter] = (),
    ) -> StreamingQuery:
        """Fan out one stream to all subscriptions; each group receives its unread records once."""

        def process_batch(batch: DataFrame, batch_key: str) -> None:
            delivered_df = self.unread(
                self.subscriptions.join(batch, ["topic"], "msg_offset")
            )
            with tallied(delivered_df, counters, batch_key):
                on_records(delivered_df, batch_key)
                self.commit(delivered_df)

        return run.start(stream, process_batch)


@dataclass(frozen=True)
class Subscription(Source):
    """A service source that reads a topic on behalf of one consumer group."""

    groups: ReaderGroups
    group_id: str
    topic: Topic

    @property
    def codec(self) -> Codec:
        return self.topic.codec

    def stream(self) -> DataFrame:
        records = self.groups.seek(self.topic, self.group_id)
        return self.groups.unread(self._addressed(records)).drop("group_id")

    def acknowledge(self, processed_df: DataFrame) -> None:
        self.groups.commit(self._addressed(processed_df))

    def _addressed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("group_id", F.lit(self.group_id))
