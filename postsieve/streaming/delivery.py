"""Pass-through record delivery: topic mirroring and dead-letter routing."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.operators.frames import cached
from postsieve.operators.records import validate_records, is_received, value_bytes
from postsieve.sources.tables import Sink
from postsieve.sources.topics import Source, Topic
from postsieve.streaming.runs import BatchHandler, Run
from postsieve.streaming.supervision import Hooks, Supervisor

log = logging.getLogger(__name__)

BATCH_REPORT = schemas.struct(
    topic=schemas.STRING,
    delivered=schemas.LONG,
    delivered_bytes=schemas.LONG,
    failed=schemas.LONG,
)
FAILURE = schemas.struct(
    topic=schemas.STRING,
    partition_id=schemas.LONG,
    msg_offset=schemas.LONG,
    transport_error=schemas.STRING,
)


def traffic(received_alias: str, bytes_alias: str, failed_alias: str) -> list[Column]:
    """Return aliased aggregates for records received, bytes received and failed reads."""
    return [
        F.count_if(is_received()).alias(received_alias),
        F.sum(F.when(is_received(), value_bytes()).otherwise(0)).alias(bytes_alias),
        F.count("transport_error").alias(failed_alias),
    ]


def mirror(
    source: DataFrame,
    target: Topic,
    failure_log: Sink,
    run: Run,
    on_report: BatchHandler,
    on_idle: Callable[[], None] = lambda: log.info("the mirror has caught up"),
) -> None:
    """Copy each received record to ``target`` byte for byte, blocking until the query terminates.

    Each failed read is written to ``failure_log`` with its error. ``on_report`` receives per-topic
    counts for each batch, with a batch key that repeats only if that batch is retried.
    """

    def process_batch(batch: DataFrame, batch_key: str) -> None:
        with cached(batch):
            target.append(batch.filter(is_received()), batch_key)
            failure_log.append(batch.filter(~is_received()), batch_key)
            report = batch.groupBy("topic").agg(
                *traffic("delivered", "delivered_bytes", "failed")
            )
            on_report(report, batch_key)

    hooks = Hooks(on_idle=lambda event: on_idle())
    with Supervisor(source.sparkSession) as supervisor:
        supervisor.start(
            "mirror", run, lambda config: config.start(source, process_batch), hooks
        )
        supervisor.wait()


def route(
    source: Source, valid_sink: Sink, dead_letter_sink: Sink, run: Run
) -> StreamingQuery:
    """Route each record, with its payload and offset, to either the valid or dead-letter sink."""

    def process_batch(batch: DataFrame, batch_key: str) -> None:
        with cached(
            validate_records(batch, source.codec).drop("message")
        ) as validated_df:
            valid_sink.append(validated_df.filter(F.isnull("reason")), batch_key)
            dead_letter_sink.append(
                validated_df.filter(F.isnotnull("reason")), batch_key
            )

    return run.start(source.stream(), process_batch)
