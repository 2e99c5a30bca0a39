"""Delivery receipts that trace where and when the services delivered each raw record."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents, times
from postsieve.operators import posts, records, stored
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.schemas import BOOLEAN, LONG, STRING, TIMESTAMP
from postsieve.sources.reporting import DeliveryReporter
from postsieve.sources.tables import AppendTable, Sink
from postsieve.sources.topics import Topic

RECEIPT = schemas.struct(
    partition_id=LONG,
    msg_offset=LONG,
    target=STRING,
    reason=STRING,
    link=STRING,
    is_hate_speech=BOOLEAN,
    stamped_at=TIMESTAMP,
    confirmed_at=TIMESTAMP,
)
FAILED_DELIVERY = schemas.struct(target=STRING, message=STRING, error=STRING)


class Tracer:
    """Wraps service outputs to write one receipt per confirmed delivery.

    Receipts are keyed by the partition and offset of the post's raw record. A failed delivery
    produces no receipt; each of its messages is written to ``failures`` with the error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.receipts = AppendTable(spark, f"{path}/receipts", RECEIPT)
        self.failures = AppendTable(spark, f"{path}/failures", FAILED_DELIVERY)
        self._outbox = f"{path}/outbox"

    def topic(self, topic: Topic) -> Topic:
        """Trace a topic, recording each post's link, timestamp and (result topic only) verdict."""

        def to_receipts(delivered_df: DataFrame) -> DataFrame:
            stamped_at = documents.string("message", posts.stamp_name(topic.name))
            verdict = F.when(
                F.col("target") == "result", documents.boolean("message", VERDICT_FIELD)
            )
            link = documents.string("message", "link")
            decoded_df = records.with_message(delivered_df, topic.codec)
            return _build_receipts(decoded_df, link, verdict, times.parse(stamped_at))

        return self._reporter(to_receipts, F.col("value").cast("string")).topic(topic)

    def table(self, table: Sink) -> Sink:
        """Trace a table sink. Receipts use the target ``db``."""

        def to_receipts(df: DataFrame) -> DataFrame:
            verdict = F.col(VERDICT_FIELD if VERDICT_FIELD in df.columns else "verdict")
            stamped_at = F.col(posts.stamp_name("db"))
            return _build_receipts(
                stored.with_extras_metadata(df), F.col("link"), verdict, stamped_at
            )

        return self._reporter(
            to_receipts, F.to_json(F.struct(table.schema.names))
        ).table(table)

    def dead_letters(self, sink: Sink) -> Sink:
        """Trace dead letters. Receipts have the target ``dead_letter``, a reason and no post fields."""

        def to_receipts(df: DataFrame) -> DataFrame:
            return df.select(*records.raw_position(df), "target", "reason")

        return self._reporter(to_receipts, F.col("value").cast("string")).table(
            sink, "dead_letter"
        )

    def _reporter(
        self, to_receipts: Callable[[DataFrame], DataFrame], message: Column
    ) -> DeliveryReporter:
        def record_outcomes(outcomes_df: DataFrame, key: str) -> None:
            self.receipts.append(
                to_receipts(outcomes_df.filter(F.isnull("error"))), key
            )
            if not (failed_df := outcomes_df.filter(F.isnotnull("error"))).isEmpty():
                self.failures.append(failed_df.withColumn("message", message), key)

        return DeliveryReporter(record_outcomes, self._outbox)


def _build_receipts(
    df: DataFrame, link: Column, verdict: Column, stamped_at: Column
) -> DataFrame:
    """Build receipts, clamping ``confirmed_at`` to at least ``stamped_at`` in case of clock skew."""
    return df.select(
        *records.raw_position(df),
        "target",
        link.alias("link"),
        verdict.alias(VERDICT_FIELD),
        stamped_at.alias("stamped_at"),
        F.greatest("confirmed_at", stamped_at).alias("confirmed_at"),
    )
