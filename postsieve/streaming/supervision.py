"""Monitoring of streaming services: start, batch, idle, failure and stop events.

Spark reports each event to a listener, which only forwards it to a single worker thread. The worker
records the event, calls the user's hooks and restarts failed services after a backoff delay.
"""

import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, field, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener, listener

from postsieve import schemas
from postsieve.operators.frames import create_local_df
from postsieve.schemas import LONG, STRING, TIMESTAMP
from postsieve.sources.tables import Sink
from postsieve.streaming.counting import BatchCounter
from postsieve.streaming.runs import Run, batch_key
from postsieve.streaming.services import Consumer

log = logging.getLogger(__name__)

START = "start"
BATCH = "batch"
IDLE = "idle"
FAILURE = "failure"
STOP = "stop"
EVENT = schemas.struct(
    service=STRING,
    event=STRING,
    happened_at=TIMESTAMP,
    records_in=LONG,
    records_out=LONG,
    set_aside=LONG,
    error=STRING,
)


@dataclass(frozen=True)
class Event:
    """A row of ``EVENT``. Batch events count the input, output and rejected records."""

    service: str
    event: str
    happened_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    records_in: int | None = None
    records_out: int | None = None
    set_aside: int | None = None
    error: str | None = None


def log_event(event: Event) -> None:
    log.log(logging.ERROR if event.error else logging.INFO, "%s", event)


@dataclass(frozen=True)
class Hooks:
    """Callbacks run serially after each batch, once per idle period, and on each failure.

    An exception in a hook is logged and does not stop the service.
    """

    on_progress: Callable[[Event], None] = log_event
    on_idle: Callable[[Event], None] = log_event
    on_failure: Callable[[Event], None] = log_event


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff between restarts, so that a short outage does not exhaust them."""

    first_seconds: float = 1.0
    max_seconds: float = 60.0

    def after(self, previous_delay: float) -> float:
        """Return double the previous delay, clamped to the bounds. Pass 0 for the first failure."""
        return max(self.first_seconds, min(2 * previous_delay, self.max_seconds))


@dataclass
class _Service:
    name: str
    launch: Callable[[], StreamingQuery]
    hooks: Hooks
    follows: bool
    restarts: int
    query: StreamingQuery | None = None
    # Failures since the last completed batch or idle event, and the most recent backoff delay.
    failures: int = 0
    pause_seconds: float = 0.0
    # Backoff timer, set while a restart is pending.
    pause: threading.Timer | None = None
    # Time of the last poll that found no input, or None if a batch has run since.
    idle_at: datetime | None = None
    has_ended: bool = False


class Supervisor:
    """Context manager that runs services and writes their events to a table."""

    def __init__(
        self,
        spark: SparkSession,
        events: Sink | None = None,
        backoff: Backoff = Backoff(),
    ):
        self._spark = spark
        self._events = events
        self._backoff = backoff
        self._services: dict[str, _Service] = {}
        self._runs: dict[uuid.UUID, _Service] = {}
        self._tallied: dict[str, Event] = {}
        self._errors: list[BaseException] = []
        self._changed = threading.Condition()
        self._worker = ThreadPoolExecutor(1, "supervisor")
        self._listener = _ForwardingListener(self._tell)

    def __enter__(self) -> Self:
        self._spark.streams.addListener(self._listener)
        return self

    def __exit__(self, *_) -> None:
        try:
            for service in self._services.values():
                self._stop(service)
        finally:
            self._spark.streams.removeListener(self._listener)
            self._worker.shutdown()

    def start[Input: (Consumer, Run)](
        self,
        name: str,
        service_input: Input,
        start_query: Callable[[Input], StreamingQuery],
        hooks: Hooks = Hooks(),
        restarts: int = 0,
    ) -> None:
        """Call ``start_query`` with a consumer or run config, retrying up to ``restarts`` times.

        Only consecutive failures count toward the limit, including restarts that fail to launch.
        For a stream without a consumer, only the input row count is available.
        """
        run = (
            service_input.run if isinstance(service_input, Consumer) else service_input
        )
        monitored_input = run = replace(run, name=f"{name}-{uuid.uuid4().hex}")
        if isinstance(service_input, Consumer):
            monitored_input = replace(
                service_input,
                run=run,
                tallies=[*service_input.tallies, self._tally(name)],
            )
        service = _Service(
            name, lambda: start_query(monitored_input), hooks, run.follow, restarts
        )
        self._services[run.name] = service
        self._worker.submit(self._launch, service).result()

    def wait(self) -> None:
        """Block until all services have ended; re-raise the error if one fails permanently."""
        self._await(
            lambda: all(service.has_ended for service in self._services.values())
        )

    def drain(self) -> None:
        """Stop each service in start order, once it is idle after all earlier ones have ended."""
        for service in self._services.values():
            self._await_idle(service, datetime.now(UTC))
            self._stop(service)
        self.wait()

    def _await_idle(self, service: _Service, since: datetime) -> None:
        self._await(lambda: service.has_ended or (service.idle_at or since) > since)

    def _await(self, is_done: Callable[[], bool]) -> None:
        with self._changed:
            self._changed.wait_for(lambda: self._errors or is_done())
        if self._errors:
            raise self._errors[0]

    def _stop(self, service: _Service) -> None:
        def request_stop() -> None:
            service.restarts = 0
            if service.pause:
                service.pause.cancel()
                service.pause.join()
                service.pause, service.has_ended = None, True
                self._write(Event(service.name, STOP))
            elif not service.has_ended:
                service.query.stop()

        self._worker.submit(request_stop).result()
        with self._changed:
            self._changed.wait_for(lambda: service.has_ended)

    def _launch(self, service: _Service) -> None:
        try:
            service.query = service.launch()
        except BaseException:
            service.has_ended = True
            raise

    def _tally(self, name: str) -> BatchCounter:
        """Build a counter that records each batch before commit, so its counts survive a crash."""

        def record_counts(counts: list[int], key: str) -> None:
            valid, invalid = counts
            event = Event(
                name, BATCH, datetime.now(UTC), valid + invalid, valid, invalid
            )
            self._write(event, key)
            self._tallied[key] = event

        return BatchCounter([F.isnull("reason"), F.isnotnull("reason")], record_counts)

    def _tell(self, message: object) -> None:
        self._worker.submit(self._take, message)

    def _take(self, message: object) -> None:
        """Dispatch a Spark listener event, or restart a service whose backoff has elapsed."""
        try:
            match message:
                case _Service(pause=timer) if timer:
                    self._restart(message)
                case listener.QueryStartedEvent(name=name) if name in self._services:
                    self._runs[message.runId] = self._services[name]
                    self._write(Event(self._services[name].name, START))
                case listener.QueryProgressEvent(progress=progress) if (
                    progress.runId in self._runs
                ):
                    self._progressed(self._runs[progress.runId], progress)
                case listener.QueryIdleEvent(runId=run_id) if run_id in self._runs:
                    self._idled(
                        self._runs[run_id], datetime.fromisoformat(message.timestamp)
                    )
                case listener.QueryTerminatedEvent(runId=run_id) if (
                    run_id in self._runs
                ):
                    self._ended(self._runs.pop(run_id), message.exception)
        except Exception as error:
            self._errors.append(error)
        with self._changed:
            self._changed.notify_all()

    def _progressed(
        self, service: _Service, progress: listener.StreamingQueryProgress
    ) -> None:
        service.failures, service.pause_seconds = 0, 0.0
        service.idle_at, key = None, batch_key(str(progress.id), progress.batchId)
        fallback_event = Event(service.name, BATCH, records_in=progress.numInputRows)
        event = self._tallied.pop(key, fallback_event)
        if event is fallback_event:
            self._write(event, key)
        _call(service.hooks.on_progress, event)

    def _idled(self, service: _Service, polled_at: datetime) -> None:
        service.failures, service.pause_seconds = 0, 0.0
        if service.idle_at is None:
            self._write(event := Event(service.name, IDLE))
            _call(service.hooks.on_idle, event)
        service.idle_at = polled_at

    def _ended(
        self, service: _Service, error: str | None, cause: Exception | None = None
    ) -> None:
        try:
            if error is None:
                if not service.follows:
                    self._idled(service, datetime.now(UTC))
                self._write(Event(service.name, STOP))
                return
            service.idle_at, service.failures = None, service.failures + 1
            self._write(event := Event(service.name, FAILURE, error=error))
            _call(service.hooks.on_failure, event)
            if service.failures > service.restarts:
                raise cause or service.query.exception()
            service.pause_seconds = self._backoff.after(service.pause_seconds)
            service.pause = threading.Timer(
                service.pause_seconds, self._tell, [service]
            )
            service.pause.start()
        except Exception as exc:
            self._errors.append(exc)
        finally:
            service.has_ended = service.pause is None

    def _restart(self, service: _Service) -> None:
        service.pause = None
        try:
            service.query = service.launch()
        except Exception as error:
            self._ended(service, repr(error), error)

    def _write(self, event: Event, key: str | None = None) -> None:
        if self._events is not None:
            self._events.append(
                create_local_df(self._spark, [astuple(event)], EVENT.toDDL()), key
            )


def _call(hook: Callable[[Event], None], event: Event) -> None:
    try:
        hook(event)
    except Exception:
        log.exception("a hook failed on %s", event)


class _ForwardingListener(StreamingQueryListener):
    def __init__(self, forward: Callable[[object], object]):
        self._forward = forward

    def onQueryStarted(self, event: object) -> None:
        self._forward(event)

    onQueryProgress = onQueryIdle = onQueryTerminated = onQueryStarted
