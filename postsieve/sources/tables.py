"""Parquet tables with append, overwrite or upsert semantics.

Writes are committed by renaming whole directories and never delete existing data. Readers never
see a partially written directory, a failed job leaves the table unchanged, and a retried batch is
detected by its key.
"""

import threading
import uuid
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.operators.frames import join_null_safe, create_empty_df, union_all
from postsieve.sources.files import BATCH_PREFIX, Location
from postsieve.sources.swaps import FolderSwapper

_MERGED_BATCHES = "_merged_batches"


class Sink(Protocol):
    """An append destination for rows matching ``schema``."""

    schema: StructType

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        """Append ``rows``. Idempotent sinks skip a ``batch_key`` they have already written."""


class _ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if not self.location.exists():
            return create_empty_df(self.spark, self.schema)
        if self.partition_by is None:
            return self.location.read(self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location.path)
            .to(self.schema)
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.to(self.schema)
        if self.partition_by is None:
            rows.write.parquet(path)
        else:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            rebalanced_df = rows.hint("rebalance", self.partition_by)
            rebalanced_df.write.partitionBy(self.partition_by).parquet(path)


class AppendTable(_ParquetTable):
    """An append-only table stored as ``batch=<key>`` directories. Supports concurrent writers."""

    @property
    def swap(self) -> FolderSwapper:
        """The swapper used to replace small files with compacted ones."""
        return FolderSwapper(self.location, self.location)

    def read(self) -> DataFrame:
        self.swap.repair()
        return super().read()

    def append(self, rows: DataFrame, batch_key: str | None = None) -> None:
        """Append ``rows`` exactly once per ``batch_key``. Empty batches are not committed."""

        def write_batch(path: str) -> bool:
            self._write(rows, path)
            return Location(self.spark, path).holds_rows()

        if not (batch_key and self.has_batch(batch_key)):
            self.location.commit(
                BATCH_PREFIX + (batch_key or f"once-{uuid.uuid4().hex}"), write_batch
            )

    def has_batch(self, batch_key: str) -> bool:
        names = (BATCH_PREFIX + batch_key, f"{_MERGED_BATCHES}/{batch_key}")
        return any((self.location / name).exists() for name in names)

    def remember(self, batch_key: str) -> None:
        """Write a marker so that the batch is still recognized after compaction."""
        (self.location / _MERGED_BATCHES / batch_key).create()


class OverwriteTable(_ParquetTable):
    """A plain Parquet table that is overwritten in full or by partition.

    Readers see only the current rows, and a failed overwrite preserves the old ones. If the writer
    is killed, each partition is either fully old or fully new once the table is next opened.
    Different partitions may be overwritten concurrently.

    Replaced data is archived under ``_superseded`` in the table directory or, for unpartitioned
    tables, in the hidden sibling directory ``_<name>_history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        root = self.location
        history_dir = root.parent / f"_{root.name}_history"
        self._swap = (
            FolderSwapper(root, root)
            if partition_by
            else FolderSwapper(root.parent, history_dir)
        )
        self._swap.repair()

    def read(self) -> DataFrame:
        self._swap.repair()
        return super().read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``rows``."""
        is_part_file = (name.startswith("part-") for name in self.location.children())
        if not (self.partition_by or all(is_part_file)):
            raise ValueError(
                f"{self.location.path} holds more than a table, and is not replaced"
            )
        with self._swap.history.draft() as staging_dir:
            self._write(
                rows,
                (
                    staging_dir
                    if self.partition_by
                    else staging_dir / self.location.name
                ).path,
            )
            self._swap.put(
                staging_dir,
                staging_dir.children() if self.partition_by else [self.location.name],
            )


Reducer = Callable[[GroupedData], DataFrame]


def make_column_reducer(**aggregates: Callable[[str], Column]) -> Reducer:
    """Build a reducer that aggregates each named column with its own function."""
    return lambda grouped: grouped.agg(
        *[fn(name).alias(name) for name, fn in aggregates.items()]
    )


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per value of ``keys``, upserted by one process at a time.

    ``reducer`` aggregates each key's rows into one and must be commutative and associative. It is
    not needed if all columns are keys. A merge writes only the incoming rows, and reads apply these
    changes to the latest snapshot. A new snapshot is written once the changes reach half the
    snapshot's size or exceed ``max_batches`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        reducer: Reducer | None = None,
        partition_by: str | None = None,
        check_every: int = 32,
        max_batches: int = 2_048,
    ):
        super().__init__(spark, path, schema, partition_by)
        if not all(
            name.startswith(("snapshots", "changes-"))
            for name in self.location.children()
        ):
            raise ValueError(f"{path} holds other data; import it with start_from")
        self._snapshots = self.location / "snapshots"
        self._keys = list(keys)
        self._fold = reducer
        self._check_every = check_every
        self._max_batches = max_batches
        self._writing = threading.Lock()

    def start_from(self, rows: DataFrame) -> None:
        """Create the initial snapshot from ``rows``, unless a snapshot already exists."""
        with self._writing:
            if self._version() == 0:
                self._take_snapshot(
                    self._folded(union_all([rows, self._changes(0).read()]))
                )

    def merge(self, rows: DataFrame, batch_key: str | None = None) -> None:
        """Upsert ``rows`` exactly once per ``batch_key``."""
        with self._writing:
            # Snapshot only before a new batch, so that a retry is still detected by its key.
            version = self._version()
            if batch_key and self._changes(version).has_batch(batch_key):
                return
            if self._is_snapshot_due(version):
                self._take_snapshot(self.read().hint("rebalance"))
                version += 1
            self._changes(version).append(self._folded(rows), batch_key)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted by ``key_filter``.

        The snapshot is not shuffled as long as the changes are small enough to broadcast.
        """
        predicate = F.lit(True) if key_filter is None else key_filter
        version = self._version()
        snapshot_df = self._snapshot(version).read().filter(predicate)
        changes = self._changes(version)
        if not changes.location.exists():
            return snapshot_df
        changes_df = changes.read().filter(predicate)
        unchanged_df, matched_df = (
            join_null_safe(snapshot_df, changes_df.select(self._keys), self._keys, how)
            for how in ("anti", "semi")
        )
        return unchanged_df.union(self._folded(matched_df.union(changes_df)))

    def superseded(self) -> list[str]:
        """List obsolete snapshot and change directories for a retention job to remove."""
        old_versions = range(self._version())
        tables = [
            *map(self._snapshot, old_versions[1:]),
            *map(self._changes, old_versions),
        ]
        return [table.location.path for table in tables]

    def _folded(self, rows: DataFrame) -> DataFrame:
        if self._fold is None:
            return rows.select(self.schema.names).distinct()
        return self._fold(rows.groupBy(self._keys)).select(self.schema.names)

    def _version(self) -> int:
        """Return the latest snapshot version, or 0 if there is no snapshot."""
        return max(
            (int(name.split("=")[1]) for name in self._snapshots.children()), default=0
        )

    def _snapshot(self, version: int) -> _ParquetTable:
        snapshot_dir = self._snapshots / f"version={version:08d}"
        return _ParquetTable(
            self.spark, snapshot_dir.path, self.schema, self.partition_by
        )

    def _changes(self, version: int) -> AppendTable:
        """Return the table of changes made after the given snapshot version."""
        changes_dir = self.location / f"changes-{version:08d}"
        return AppendTable(self.spark, changes_dir.path, self.schema, self.partition_by)

    def _take_snapshot(self, rows: DataFrame) -> None:
        name = f"version={self._version() + 1:08d}"
        self._snapshots.commit(name, lambda path: self._write(rows, path))

    def _is_snapshot_due(self, version: int) -> bool:
        changes = self._changes(version).location
        snapshot = self._snapshot(version).location
        num_batches = changes.entry_count()
        check_size = num_batches > 0 and num_batches % self._check_every == 0
        return num_batches > self._max_batches or (
            check_size and 2 * changes.size() >= snapshot.size()
        )


def day_range_filter(rows: DataFrame, before: int = 0, after: int = 0) -> Column:
    """Build a partition-pruning predicate for a range of days around each ``day`` in ``rows``."""
    days = {day for (day,) in rows.select("day").distinct().collect()}
    return F.col("day").isin(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )
