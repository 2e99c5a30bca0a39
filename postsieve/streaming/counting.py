"""Record counts for streaming queries, collected without rereading the source."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.operators.frames import cached, create_local_df, union_all
from postsieve.operators.records import is_received
from postsieve.sources.tables import AppendTable

log = logging.getLogger(__name__)

REPORT_EVERY = 100
COUNT_REPORT = schemas.struct(
    group_id=schemas.STRING,
    topic=schemas.STRING,
    report=schemas.STRING,
    messages=schemas.LONG,
    reported_at=schemas.TIMESTAMP,
)


@dataclass(frozen=True)
class BatchCounter:
    """Predicates to count (``tests``) and a ``record`` callback for the counts and batch key."""

    tests: Sequence[Column]
    record: Callable[[list[int], str], None]


@contextmanager
def tallied(
    batch: DataFrame, tallies: Sequence[BatchCounter], batch_key: str
) -> Iterator[None]:
    """Cache a batch while the block processes it, then record its counts.

    Counts are observed during the pass that materializes the cache. Relying on the block's writes
    would miss retried batches, which sinks skip without reading.
    """
    with cached(batch):
        counts_per_counter = _observe_counts(batch, tallies) if tallies else []
        yield
    for counter, counts in zip(tallies, counts_per_counter):
        counter.record(counts, batch_key)


def _observe_counts(
    batch: DataFrame, tallies: Sequence[BatchCounter]
) -> list[list[int]]:
    predicates = [predicate for counter in tallies for predicate in counter.tests]
    observation = Observation()
    metrics = [
        F.count_if(predicate).alias(str(i)) for i, predicate in enumerate(predicates)
    ]
    observed_df = batch.observe(observation, F.count("*"), *metrics)
    observed_df.select().write.save(format="noop", mode="append")
    counts = map(observation.get.get, map(str, range(len(predicates))))
    return [[next(counts) for _ in counter.tests] for counter in tallies]


class Reader(NamedTuple):
    """A consumer group and one of the topics it subscribes to."""

    group_id: str
    topic: str


def log_progress(reader: Reader, reached: range) -> None:
    log.info(
        "%s has read %d messages of %s", reader.group_id, reached[-1], reader.topic
    )


class MessageCounts:
    """Tracks each reader's running message total, reporting progress every 100 messages by default.

    A batch's reports and updated totals are written in one append under its key, so retries and
    restarts never double-count. ``on_progress`` is then called with the reader and the milestones
    (multiples of ``report_interval``) it reached. Services may share a directory as long as no
    reader is active in more than one of them at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_progress: Callable[[Reader, range], None] = log_progress,
        report_interval: int = REPORT_EVERY,
    ):
        self._reports = AppendTable(spark, path, COUNT_REPORT)
        self._on_progress = on_progress
        self._every = report_interval
        self._totals: dict[Reader, tuple[int, datetime]] = {}

    def of_group(self, group_id: str, *topics: str) -> BatchCounter:
        """Create a counter for a service that reads ``topics`` as a single consumer group."""
        return self._tally(
            {Reader(group_id, name): F.col("topic") == name for name in topics}
        )

    def of_subscriptions(self, subscriptions_df: DataFrame) -> BatchCounter:
        """Create a counter for a multi-subscription stream with ``group_id, topic`` columns."""
        readers = [
            Reader(*row) for row in subscriptions_df.select(*Reader._fields).collect()
        ]
        group_id, topic = map(F.col, Reader._fields)
        return self._tally(
            {r: (group_id == r.group_id) & (topic == r.topic) for r in readers}
        )

    def read(self) -> DataFrame:
        """Return each reader's ``progress`` reports, one per milestone, and latest ``total``."""
        return union_all(
            [self._reports.read().filter("report = 'progress'"), self._last_totals()]
        )

    def _last_totals(self) -> DataFrame:
        totals = (
            self._reports.read()
            .filter("report = 'total'")
            .groupBy(*Reader._fields, "report")
        )
        return totals.agg(
            *(F.max(name).alias(name) for name in ("messages", "reported_at"))
        )

    def _load(self) -> None:
        rows = zip(*self._last_totals().toArrow().to_pydict().values())
        self._totals |= {
            Reader(group, topic): (count, ts) for group, topic, _, count, ts in rows
        }

    def _tally(self, reader_filters: Mapping[Reader, Column]) -> BatchCounter:
        def record_counts(counts: list[int], batch_key: str) -> None:
            if self._reports.has_batch(batch_key):
                self._load()
            else:
                self._add(
                    {r: count for r, count in zip(reader_filters, counts) if count},
                    batch_key,
                )

        self._load()
        self._add(
            {reader: 0 for reader in reader_filters if reader not in self._totals}
        )
        return BatchCounter(
            [predicate & is_received() for predicate in reader_filters.values()],
            record_counts,
        )

    def _add(self, counts: Mapping[Reader, int], batch_key: str | None = None) -> None:
        if not counts:
            return
        now = datetime.now(UTC)
        interval = self._every
        updates = {}
        for reader, count in counts.items():
            prev_total, prev_ts = self._totals.get(reader, (0, now))
            updates[reader] = (
                prev_total - prev_total % interval + interval,
                prev_total + count,
                max(now, prev_ts),
            )
        totals_df = create_local_df(
            self._reports.spark,
            ((*reader, *update) for reader, update in updates.items()),
            "group_id string, topic string, due long, messages long, reported_at timestamp",
        )
        milestones = F.explode(
            F.sequence("due", "messages", F.lit(interval).cast("long"))
        )
        reports = {
            "progress": totals_df.filter("due <= messages").withColumn(
                "messages", milestones
            )
        }
        reports["total"] = totals_df
        report_dfs = (
            df.withColumn("report", F.lit(name)) for name, df in reports.items()
        )
        self._reports.append(union_all(report_dfs).coalesce(1), batch_key)
        self._totals |= {reader: update[1:] for reader, update in updates.items()}
        for reader, (next_milestone, total, _) in updates.items():
            if reached := range(next_milestone, total + 1, interval):
                self._on_progress(reader, reached)
