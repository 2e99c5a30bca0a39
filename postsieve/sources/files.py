"""Path utilities and Parquet readers for any Hadoop-compatible file system."""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Session config key that limits how many bytes a file stream reads per micro-batch.
MAX_BATCH_BYTES = "spark.postsieve.stream.maxBatchBytes"
_DEFAULT_BATCH_BYTES_PER_CORE = 64 << 20

BATCH_PREFIX = "batch="

_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Location:
    """A file or directory path, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._qualified.toUri().toASCIIString()

    def create(self) -> None:
        """Create an empty directory if the path does not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    @property
    def in_full(self) -> str:
        """The fully qualified path, including its scheme, independent of the working directory."""
        return self._qualified.toString()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._qualified.getParent().toString())

    @property
    def name(self) -> str:
        return self._qualified.getName()

    def children(self, hidden: bool = False) -> list[str]:
        """List entry names in sorted order, by default excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def entry_count(self) -> int:
        """Count the entries in this directory, including hidden ones."""
        return (
            len(self._file_system.listStatus(self._hadoop_path)) if self.exists() else 0
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a unique hidden staging path inside this directory and clean it up on exit."""
        staging_dir = self / "_drafts" / f"_{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def move_to(self, target: "Location") -> bool:
        """Rename this directory; return False if the target exists or is created concurrently.

        Requires a file system with atomic directory renames.
        """
        if target.exists():
            return False
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
        # If another process created the target first, Hadoop moves the source inside it.
        nested = target / self._hadoop_path.getName()
        if nested.exists():
            self._file_system.rename(nested._hadoop_path, self._hadoop_path)
            return False
        return True

    def commit(self, name: str, write: Callable[[str], bool | None]) -> bool:
        """Atomically create the subdirectory ``name`` and return whether this call created it.

        Unless ``name`` exists, ``write`` populates a staging path. It can return False to abort.
        """
        if (self / name).exists():
            return False
        with self.draft() as staging_dir:
            return write(staging_dir.path) is not False and staging_dir.move_to(
                self / name
            )

    @contextmanager
    def holding(self, name: str, write: Callable[[str], None]) -> Iterator["Location"]:
        """Commit and yield a subdirectory, then delete it if this call created it.

        If the block raises, the subdirectory is kept for a retry.
        """
        created = self.commit(name, write)
        yield self / name
        if created:
            self._file_system.delete((self / name)._hadoop_path, True)

    def write_temporary(self, df: DataFrame) -> Callable[[], object]:
        """Write a temporary table that is deleted on application exit or by the returned callback.

        The write fails if the path exists, so cleanup never deletes pre-existing data.
        """

        def cleanup() -> None:
            self._file_system.delete(self._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)

        df.write.mode("errorifexists").parquet(self.path)
        self._file_system.deleteOnExit(self._hadoop_path)
        return cleanup

    def holds_rows(self) -> bool:
        """Check whether a Parquet write produced rows. An empty write leaves one empty file."""
        if self.entry_count() > 2:
            return True
        parts = [self / name for name in self.children()]
        return any(not part._is_file() or part._row_groups() > 0 for part in parts)

    def is_partitioned(self) -> bool:
        """Check for ``column=value`` partition directories, ignoring batch directories."""

        def count_matches(pattern: str) -> int:
            return len(
                self._file_system.globStatus((self / pattern)._hadoop_path) or ()
            )

        return not self._is_file() and count_matches("*=*") > count_matches(
            f"{BATCH_PREFIX}*"
        )

    def read(self, schema: StructType, spread: bool = False) -> DataFrame:
        """Read this path as Parquet. ``spread`` repartitions small inputs for parallelism."""
        reader = self.spark.read.schema(schema)
        df = reader.parquet(self.path, recursiveFileLookup=not self.is_partitioned())
        return (self._spread(df) if spread else df).select(schema.names)

    def stream(self, schema: StructType, spread: bool = False) -> DataFrame:
        """Stream existing and new Parquet files, with the same options as ``read``."""
        df = self._arriving("parquet", schema, recursive=not self.is_partitioned())
        return (self._spread(df) if spread else df).select(schema.names)

    def stream_lines(self) -> DataFrame:
        """Stream existing and new text files, with one ``value`` row per line."""
        return self._arriving("text", "value string", recursive=True)

    def _arriving(
        self, file_format: str, schema: StructType | str, recursive: bool
    ) -> DataFrame:
        default_bytes = (
            _DEFAULT_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.options(
            recursiveFileLookup=recursive,
            maxBytesPerTrigger=self.spark.conf.get(MAX_BATCH_BYTES, str(default_bytes)),
            # By default, Spark ignores files more than a week older than the newest file.
            maxFileAge="36500d",
        )
        # The file source accepts a single file only if its name is written as a glob pattern.
        path = re.sub("([^/]+)$", r"{\1}", self.path) if self._is_file() else self.path
        return reader.load(path, file_format, schema)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition a small input with too few splits. Large inputs are never shuffled."""
        cores = self.spark.sparkContext.defaultParallelism
        summary = self._file_system.getContentSummary(self._hadoop_path)
        num_tasks = min(cores, math.ceil(summary.getLength() / _MIN_TASK_BYTES))
        num_splits = self._row_groups() if self._is_file() else summary.getFileCount()
        has_enough_splits = (
            2 * max(1, num_splits, summary.getLength() / _MAX_TASK_BYTES) > num_tasks
        )
        return df if has_enough_splits else df.repartition(num_tasks)

    def _row_groups(self) -> int:
        parquet = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return (
            parquet.readFooter(self._configuration, self._hadoop_path)
            .getBlocks()
            .size()
        )

    def _is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    @cached_property
    def _configuration(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _qualified(self):
        return self._file_system.makeQualified(self._hadoop_path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._configuration)
