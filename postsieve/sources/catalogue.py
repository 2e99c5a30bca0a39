"""Metadata tables for landed files: time ranges of forum page files, and processed tweet files.

Scheduled runs use them to skip files that cannot contain the requested records. Apart from file
listing, the cost of a run then scales with the new data rather than with the full history.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from postsieve import schemas
from postsieve.functions import times
from postsieve.operators import forum
from postsieve.operators.frames import cached
from postsieve.schemas import DATE, LONG, STRING
from postsieve.scratch import stashed
from postsieve.sources import landing
from postsieve.sources.files import Location
from postsieve.sources.tables import KeyedTable, Sink, make_column_reducer
from postsieve.streaming.runs import Run

RECORD_STATS = schemas.struct(records=LONG, min_created_utc=LONG, max_created_utc=LONG)
LANDED_FILE = schemas.struct(
    kind=STRING,
    file=STRING,
    folder=STRING,
    landed_day=DATE,
    pages=LONG,
    failed_pages=LONG,
    unreadable_pages=LONG,
    communities=MapType(STRING, RECORD_STATS),
)


class PageCatalogue:
    """Metadata with one row per landed file. Files must land atomically and be immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        keys = ["kind", "file"]
        keep_first = make_column_reducer(
            **{name: F.first for name in LANDED_FILE.names if name not in keys}
        )
        # The table's snapshots avoid reading one small file for every previous run.
        self._files = KeyedTable(spark, f"{path}/files", LANDED_FILE, keys, keep_first)

    def update(
        self, folders: Mapping[str, str], failed_sink: Sink, corrupt_sink: Sink
    ) -> None:
        """Register the files that have landed in each kind's folder since the last update.

        A streaming query discovers new files and parses each once. Failed pages and corrupt lines
        are written to their sinks under the query's batch keys, so retries are idempotent.
        """
        for kind, folder in folders.items():
            source_id = uuid.uuid5(
                uuid.NAMESPACE_URL, Location(self._spark, folder).uri()
            )
            run_config = Run(f"{self._path}/progress/{kind}-{source_id}")
            pages = landing.stream_files(self._spark, folder, forum.PAGE_SCHEMAS[kind])
            process_batch = partial(
                self._enter, kind, folder, failed_sink, corrupt_sink
            )
            run_config.start(pages, process_batch).awaitTermination()

    def read(self, community: str = forum.COMMUNITY) -> DataFrame:
        """Return each file with the count and time range of a community's timestamped records."""
        stats = F.try_element_at("communities", F.lit(community))
        files = self._files.read().withColumns(
            {name: stats[name] for name in RECORD_STATS.names}
        )
        return files.drop("communities").fillna({"records": 0})

    def files_to_open(
        self,
        kind: str,
        cursors: Mapping[str, int],
        community: str = forum.COMMUNITY,
        page_size: int | None = None,
    ) -> DataFrame:
        """Return files with unread records, pruned to the oldest page if ``page_size`` is given.

        The page's upper bound is the timestamp at which fully unread files alone would fill it.
        """
        candidates = self.read(community).filter(
            (F.col("kind") == kind) & has_unread_records(cursors)
        )
        if page_size is None:
            return candidates
        unread = candidates.filter(
            F.col("min_created_utc") > forum.epoch_seconds_for_kind(cursors)
        )
        remaining = page_size
        for file in (
            unread.orderBy("max_created_utc").select(RECORD_STATS.names).take(page_size)
        ):
            remaining -= file.records
            if remaining <= 0:
                return candidates.filter(
                    F.col("min_created_utc") <= file.max_created_utc
                )
        return candidates

    def _enter(
        self,
        kind: str,
        folder: str,
        failed_sink: Sink,
        corrupt_sink: Sink,
        pages: DataFrame,
        key: str,
    ) -> None:
        is_readable = F.isnull(landing.CORRUPT_RECORD_COLUMN)
        is_failed = is_readable & ~forum.is_successful_page().eqNullSafe(True)
        with cached(pages):
            failed_sink.append(
                pages.filter(is_failed).withColumn("kind", F.lit(kind)), key
            )
            corrupt_sink.append(landing.LandedData(pages).unreadable, key)
            files = pages.groupBy("file").agg(
                times.day(F.min("fetched_at")).alias("landed_day"),
                F.count("*").alias("pages"),
                F.count_if(is_failed).alias("failed_pages"),
                F.count_if(~is_readable).alias("unreadable_pages"),
            )
            entries = files.join(
                _compute_file_stats(kind, pages.filter(is_readable)), "file", "left"
            )
            metadata = {
                "kind": F.lit(kind),
                "folder": F.lit(Location(self._spark, folder).in_full),
            }
            self._files.merge(entries.withColumns(metadata), key)


class FileLedger:
    """Log of fully processed files, for sources that have no cursor.

    Files must land atomically and be immutable. Their names and dates may be in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._taken = KeyedTable(spark, path, schemas.struct(file=STRING), ["file"])

    def new_files(self, folder: str) -> DataFrame:
        """Snapshot unprocessed files as ``file, folder``; later arrivals wait for the next run."""
        all_files = landing.list_files(self._taken.spark, folder)
        return stashed(all_files.join(self._taken.read(), "file", "anti"))

    def mark_taken(self, files: DataFrame) -> None:
        self._taken.merge(files)


def has_unread_records(cursors: Mapping[str, int]) -> Column:
    """Build a predicate for ``PageCatalogue.read`` files with records past their kind's cursor."""
    return (
        F.col("max_created_utc") > forum.epoch_seconds_for_kind(cursors)
    ).eqNullSafe(True)


def _compute_file_stats(kind: str, pages: DataFrame) -> DataFrame:
    records = forum.records(forum.select_cursor_fields({kind: pages}), keep=["file"])
    grouped = records.dropna(subset=["subreddit", "created_utc"]).groupBy(
        "file", "subreddit"
    )
    stats = F.struct(F.count("*"), F.min("created_utc"), F.max("created_utc")).cast(
        RECORD_STATS
    )
    entries = F.collect_list(F.struct("subreddit", "extent"))
    by_file = grouped.agg(stats.alias("extent")).groupBy("file")
    return by_file.agg(F.map_from_entries(entries).alias("communities"))
