"""Materialization of intermediate data in shared storage, where it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postsieve.session import is_local
from postsieve.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder. Spark's own
    checkpoints are sent to the folder if they have no place yet.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if not (configured_dir or current_dir or is_local(spark)):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    shared_dir = configured_dir or current_dir or tempfile.mkdtemp(prefix="postsieve-")
    if current_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/postsieve/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for results that are reused."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stashed(df: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and read it back.

    Like ``checkpoint_dataframe``, but compact and with size statistics for the planner. The table
    is written to a new directory, which is deleted when the enclosing ``materialize_and_clean_up``
    or ``working_tables`` scope exits, or otherwise when the application ends. If ``into`` is
    given, the table is read back in that session.
    """
    location = Location(df.sparkSession, make_unique_path(df.sparkSession, "stash"))
    cleanup = location.write_temporary(df)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return (into or df.sparkSession).read.schema(df.schema).parquet(location.path)


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse until the application ends, ignoring any cleanup scope."""
    with _cleanup_scope(None):
        return stashed(df)


@contextmanager
def working_tables() -> Iterator[None]:
    """On exit, even on error, delete the temporary tables this thread created in the block."""
    with ExitStack() as stack, _cleanup_scope(stack):
        yield


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute()``, then delete the intermediate tables it created."""
    with ExitStack() as stack:
        with _cleanup_scope(stack):
            df = compute()
        return stashed(df)


@contextmanager
def _cleanup_scope(removals: ExitStack | None) -> Iterator[None]:
    token = _cleanup_stack.set(removals)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)
