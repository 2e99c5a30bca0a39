"""Configure and start streaming queries that process micro-batches with ``foreachBatch``."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postsieve.scratch import working_tables
from postsieve.session import SHUFFLE_PARTITIONS, is_local, overridden

BatchHandler = Callable[[DataFrame, str], None]

# Use RocksDB to keep keyed state on executor disk instead of the heap, unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_IDLE_INTERVAL = "spark.sql.streaming.noDataProgressEventInterval"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query processes all available data and stops. With ``follow`` it polls every
    ``poll_seconds`` until stopped, and notifies listeners after ``idle_seconds`` without new
    data. Restarting with the same ``checkpoint`` resumes the query.
    """

    checkpoint: str
    follow: bool = False
    poll_seconds: float = 1.0
    idle_seconds: float = 1.0
    name: str | None = None

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch and a key stable across retries.

        The handler's scratch tables are deleted after each batch to keep disk usage bounded.
        """
        return self._start(stream, handler, "append", {})

    def start_aggregate(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Like ``start``, for a stateful query in update mode: batches contain only changed keys.

        ``state_partitions`` is fixed for the lifetime of the checkpoint. It defaults to the
        session's shuffle partition count, capped at the number of cores in local mode.
        """
        settings = _state_settings(stream.sparkSession, state_partitions)
        return self._start(stream, handler, "update", settings)

    def _start(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str,
        settings: dict[str, str],
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with working_tables():
                handler(batch, batch_key(query_id, batch_id))

        writer = stream.writeStream.foreachBatch(process_batch).options(
            checkpointLocation=self.checkpoint
        )
        if self.follow:
            writer = writer.trigger(processingTime=f"{self.poll_seconds:.3f} seconds")
            settings = {
                **settings,
                _IDLE_INTERVAL: f"{round(1_000 * self.idle_seconds)}ms",
            }
        else:
            writer = writer.trigger(availableNow=True)
        # The query copies the session config at startup, so a temporary override is enough.
        with _START_LOCK, overridden(stream.sparkSession, settings):
            return writer.start(outputMode=output_mode, queryName=self.name)


def batch_key(query_id: str, batch_id: int) -> str:
    """Return a micro-batch identifier that is stable across retries."""
    return f"{query_id}-{batch_id:010d}"


def _state_settings(spark: SparkSession, num_partitions: int | None) -> dict[str, str]:
    if num_partitions is None:
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        if is_local(spark):
            num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    store_settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    return {**store_settings, SHUFFLE_PARTITIONS: str(num_partitions)}
