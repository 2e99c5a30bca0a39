"""Topic and table wrappers that report each message's delivery status to a callback."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.functions import times
from postsieve.sources.files import Location
from postsieve.sources.tables import Sink
from postsieve.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryReporter:
    """Writes batches to a sink and calls ``hook`` with their rows and a batch key.

    Each row is tagged with its ``target`` and either ``confirmed_at`` on success or ``error`` on
    failure, in which case the exception is re-raised. A batch is persisted in the ``outbox``
    directory until it is reported, so a retry delivers and reports identical rows, including
    timestamps, under the same key.
    """

    hook: Callable[[DataFrame, str], None]
    outbox: str

    def topic(self, topic: Topic) -> Topic:
        """Wrap a topic so that every append, from any source or service, is reported."""
        return _ReportingTopic(topic, self)

    def table(self, table: Sink, target: str = "db") -> Sink:
        """Wrap a table so that every append is reported."""
        return _ReportingTable(table, self, target)

    def send(
        self, rows: DataFrame, sink: Sink | Topic, target: str, batch_key: str | None
    ) -> None:
        """Append one batch to ``sink`` and report its delivery status."""
        key = f"{target}-{batch_key or uuid.uuid4().hex}"
        with Location(rows.sparkSession, self.outbox).holding(
            key, rows.write.parquet
        ) as batch_dir:
            staged_df = batch_dir.read(rows.schema)
            try:
                sink.append(staged_df, batch_key)
            except Exception as error:
                log.error(
                    "could not deliver the rows in %s to %s: %s",
                    batch_dir.path,
                    target,
                    error,
                )
                self.hook(
                    _add_delivery_status(staged_df, target, str(error)),
                    f"failed-{uuid.uuid4().hex}",
                )
                raise
            self.hook(_add_delivery_status(staged_df, target, None), key)


def _add_delivery_status(df: DataFrame, target: str, error: str | None) -> DataFrame:
    return df.withColumns(
        {
            "target": F.lit(target),
            "error": F.lit(error).cast("string"),
            "confirmed_at": F.when(F.lit(error is None), times.now()),
        }
    )


@dataclass(frozen=True)
class _ReportingTable:
    table: Sink
    reporter: DeliveryReporter
    target: str

    @property
    def schema(self) -> StructType:
        return self.table.schema

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        self.reporter.send(rows, self.table, self.target, batch_key)


class _ReportingTopic(Topic):
    def __init__(self, topic: Topic, reporter: DeliveryReporter):
        super().__init__(topic.name, topic.codec)
        self._topic, self._reporter = topic, reporter

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        self._reporter.send(rows, self._topic, self.name or "topics", batch_key)

    def read(self) -> DataFrame:
        return self._topic.read()

    def stream(self, start_offsets: DataFrame | None = None) -> DataFrame:
        return self._topic.stream(start_offsets)

    def extents(self, known: DataFrame | None = None) -> DataFrame:
        return self._topic.extents(known)
