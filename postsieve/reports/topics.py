"""Topic and consumer group monitoring metrics, computed from topic records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions import times
from postsieve.operators.frames import Lookup
from postsieve.operators.records import is_received, value_bytes
from postsieve.operators.running import running_sums, with_row_numbers
from postsieve.scratch import checkpoint_dataframe, stashed

_PARTITION = ["topic", "partition_id"]


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute the lag in records, bytes and seconds per consumer group and partition.

    Records are counted because offsets can have gaps. Time lag is the age of the oldest unread
    record relative to the topic's latest record.
    """
    consumer_keys = ["group_id", *_PARTITION]
    sizes = records.select(
        *_PARTITION, "msg_offset", "produced_at", value_bytes().alias("bytes")
    )
    lag_stats = (
        _filter_unread_records(sizes, offsets)
        .groupBy(consumer_keys)
        .agg(
            F.count("*").alias("lag_records"),
            F.sum("bytes").alias("lag_bytes"),
            F.min("produced_at").alias("oldest_unread_at"),
        )
    )
    return (
        offsets.join(lag_stats, consumer_keys, "left")
        .join(_latest_timestamp_per_topic(records), "topic", "left")
        .select(
            *consumer_keys,
            "lag_records",
            "lag_bytes",
            "oldest_unread_at",
            times.seconds_between("oldest_unread_at", "newest_at").alias("lag_seconds"),
        )
        .fillna(0, ["lag_records", "lag_bytes", "lag_seconds"])
    )


def retention_risk(
    records: DataFrame,
    offsets: DataFrame,
    retention_hours: int = 168,
    warning_hours: int = 24,
) -> DataFrame:
    """Count unread records past or near the retention limit per consumer group and topic.

    Age is relative to the topic's latest record. Groups with no unread records are omitted.
    """
    consumer_offsets = stashed(
        offsets.join(_latest_timestamp_per_topic(records), "topic")
    )
    hours_left = (
        retention_hours - times.seconds_between("produced_at", "newest_at") / times.HOUR
    )
    return (
        _filter_unread_records(records, consumer_offsets)
        .groupBy("group_id", "topic")
        .agg(
            F.count("*").alias("unread"),
            F.count_if(hours_left < 0).alias("expired"),
            F.count_if((hours_left >= 0) & (hours_left < warning_hours)).alias(
                "expiring"
            ),
            F.min(hours_left).alias("hours_left"),
        )
    )


def partition_balance(records: DataFrame) -> DataFrame:
    """Compute traffic per partition, with ``load`` as its bytes divided by the topic average."""
    partition_stats = (
        records.filter(is_received())
        .groupBy(_PARTITION)
        .agg(F.count("*").alias("messages"), F.sum(value_bytes()).alias("total_bytes"))
    )
    avg_bytes = F.avg("total_bytes").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load", F.try_divide("total_bytes", avg_bytes))


def dead_letter_trend(validated: DataFrame) -> DataFrame:
    """Count dead letters per topic, day and reason, with their share of the topic's daily total."""
    counts = validated.groupBy(
        "topic", times.day("produced_at").alias("day"), "reason"
    ).agg(F.count("*").alias("records"), F.min("produced_at").alias("first_at"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic", "day"))
    return counts.withColumn("share", share).filter(F.isnotnull("reason"))


def progress_log(records: DataFrame, interval: int = 100) -> DataFrame:
    """Report the timestamp and elapsed time after every ``interval`` messages in each topic."""
    order_by = ["produced_at", "partition_id", "msg_offset"]
    received = records.filter(is_received()).select("topic", *order_by)
    numbered = with_row_numbers(received, ["topic"], order_by, "messages")
    milestones = checkpoint_dataframe(
        numbered.filter(F.col("messages") % interval == 0)
    )
    previous = milestones.select(
        "topic",
        (F.col("messages") + interval).alias("messages"),
        F.col("produced_at").alias("since"),
    )
    return milestones.join(previous, ["topic", "messages"], "left").select(
        "topic",
        "messages",
        "partition_id",
        "msg_offset",
        F.col("produced_at").alias("reached_at"),
        times.seconds_between("since", "produced_at").alias("elapsed_seconds"),
    )


def one_minute_rate(records: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """Compute running totals and exponentially weighted rates at the end of each active minute.

    Each record has weight ``exp(-age / 60 s) / 60 s``. Weights are pre-aggregated per minute, and
    each sum is then carried forward within the horizon, decaying by a factor of ``1/e`` per minute.
    """
    minute = times.epoch_period("produced_at", times.MINUTE)
    minute_end = F.timestamp_seconds((minute + 1) * times.MINUTE)
    weight = (
        F.exp(-times.seconds_between("produced_at", minute_end) / times.MINUTE)
        / times.MINUTE
    )
    minute_stats = (
        records.filter(is_received())
        .groupBy("topic", minute.alias("minute"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(value_bytes()).alias("bytes"),
            F.sum(weight).alias("message_rate"),
            F.sum(weight * value_bytes()).alias("byte_rate"),
        )
    )
    day = F.floor(F.col("minute") / (times.DAY // times.MINUTE))
    total_cols = {"total_messages": "messages", "total_bytes": "bytes"}
    age = F.col("age")
    minute_start = F.timestamp_seconds((F.col("minute") + age) * times.MINUTE)
    return (
        running_sums(minute_stats, ["topic"], "minute", day, total_cols)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(horizon_minutes - 1))))
        .groupBy("topic", minute_start.alias("minute_start"))
        .agg(
            *[F.max(F.when(age == 0, F.col(name))).alias(name) for name in total_cols],
            F.sum(F.col("message_rate") * F.exp(-age)).alias("messages_per_second"),
            F.sum(F.col("byte_rate") * F.exp(-age)).alias("bytes_per_second"),
        )
        .filter(F.isnotnull("total_messages"))
    )


def _filter_unread_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    joined = Lookup.of(offsets).join(records, _PARTITION, spread="msg_offset")
    return joined.filter(F.col("msg_offset") >= F.col("next_offset"))


def _latest_timestamp_per_topic(records: DataFrame) -> DataFrame:
    return records.groupBy("topic").agg(F.max("produced_at").alias("newest_at"))
