"""Tests for service hooks, events and live message counts. All posts and failures are synthetic."""

import queue
import time
from dataclasses import replace
from functools import partial
from itertools import cycle

import pytest
from pyspark.errors import StreamingQueryException

from postsieve.streaming import services
from postsieve.streaming.counting import MessageCounts
from postsieve.streaming.deployment import service_summary
from postsieve.streaming.supervision import EVENT, Backoff, Hooks, Supervisor
from tests.builders import messages, record
from tests.comparing import assert_same_rows, to_sorted_rows

TIMEOUT_SECONDS = 120


def make_continuous_consumer(consumer: services.Consumer) -> services.Consumer:
    run = replace(consumer.run, follow=True, poll_seconds=0.1, idle_seconds=0.1)
    return replace(consumer, run=run)


def make_flaky_step(num_failures: int):
    failures = iter(range(num_failures))

    def step(df, *_):
        if next(failures, None) is not None:
            raise OSError("made-up outage")
        return df

    return step


def test_hooks_receive_events_from_running_stage_without_polling(spark, work, arrive):
    received = queue.Queue()
    events = work.table("events", EVENT)
    target = work.topic("out")
    consumer = make_continuous_consumer(
        work.consumer("own", arrive(record(0, {"text": "a"}), record(1, b"?")))
    )
    launch = partial(services.relay, stage=make_flaky_step(1), target=target)
    with Supervisor(spark, events) as supervisor:
        supervisor.start(
            "own",
            consumer,
            launch,
            Hooks(received.put, received.put, received.put),
            restarts=1,
        )
        failure, batch, idle = (received.get(timeout=TIMEOUT_SECONDS) for _ in range(3))
        assert "made-up outage" in failure.error and idle.event == "idle"
        assert (batch.records_in, batch.records_out, batch.set_aside) == (2, 1, 1)
        arrive(record(2, {"text": "b"}))
        assert [received.get(timeout=TIMEOUT_SECONDS).event for _ in range(2)] == [
            "batch",
            "idle",
        ]
    logged = [row.event for row in events.read().orderBy("happened_at").collect()]
    assert logged == [
        "start",
        "failure",
        "start",
        "batch",
        "idle",
        "batch",
        "idle",
        "stop",
    ]
    assert sorted(message["text"] for message in messages(target)) == ["a", "b"]


def test_batch_failing_after_write_is_counted_once(spark, work, arrive):
    events = work.table("events", EVENT)
    raw = arrive(record(0, {"text": "a"}), record(1, b"?"))
    consumer = replace(work.consumer("store", raw), on_error=make_flaky_step(2))
    hooks = Hooks(on_failure=lambda event: 1 / 0)
    with Supervisor(spark, events) as supervisor:
        supervisor.start(
            "store", consumer, partial(services.store, table=work.table()), hooks, 2
        )
        supervisor.wait()
    assert_same_rows(
        service_summary(events.read()).drop("error"), [("store", 3, 2, 2, 1, 1, 1)]
    )
    assert work.table().read().count() == 1


def test_service_exhausting_restarts_stops_other_services(spark, work, arrive):
    events = work.table("events", EVENT)
    raw = arrive(record(0, {"text": "a"}))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        with Supervisor(spark, events) as supervisor:
            for name, num_failures in (("sound", 0), ("broken", 9)):
                launch = partial(
                    services.relay,
                    stage=make_flaky_step(num_failures),
                    target=work.topic(name),
                )
                supervisor.start(
                    name,
                    make_continuous_consumer(work.consumer(name, raw)),
                    launch,
                    restarts=1,
                )
            supervisor.wait()
    exit_events_df = (
        events.read().filter("event IN ('stop', 'failure')").select("service", "event")
    )
    assert_same_rows(
        exit_events_df,
        [("sound", "stop"), ("broken", "failure"), ("broken", "failure")],
    )


def test_backoff_doubles_up_to_max_delay():
    assert [Backoff(2, 9).after(last_delay) for last_delay in (0, 2, 4, 8, 9)] == [
        2,
        4,
        8,
        9,
        9,
    ]


def test_only_consecutive_failures_count_toward_restart_limit(spark, work, arrive):
    received = queue.Queue()
    failure_flags = cycle([True, False])
    target = work.topic("out")

    def fail_every_other_call(df):
        if next(failure_flags):
            raise OSError("made-up outage")
        return df

    consumer = make_continuous_consumer(
        work.consumer("own", arrive(record(0, {"text": "a"})))
    )
    launch = partial(services.relay, stage=fail_every_other_call, target=target)
    with Supervisor(spark, backoff=Backoff(0)) as supervisor:
        supervisor.start(
            "own",
            consumer,
            launch,
            Hooks(received.put, on_failure=received.put),
            restarts=1,
        )
        assert [received.get(timeout=TIMEOUT_SECONDS).event for _ in range(2)] == [
            "failure",
            "batch",
        ]
        arrive(record(1, {"text": "b"}))
        assert [received.get(timeout=TIMEOUT_SECONDS).event for _ in range(2)] == [
            "failure",
            "batch",
        ]
    assert sorted(message["text"] for message in messages(target)) == ["a", "b"]


def test_failed_relaunch_is_retried_with_longer_backoff(spark, work, arrive):
    launch_times = []
    failures = []
    stage = make_flaky_step(1)

    def launch(consumer):
        launch_times.append(time.monotonic())
        if len(launch_times) == 2:
            raise ConnectionError("made-up refusal")
        return services.relay(consumer, stage, work.topic("out"))

    consumer = work.consumer("own", arrive(record(0, {"text": "a"})))
    with Supervisor(spark, backoff=Backoff(0.3)) as supervisor:
        supervisor.start(
            "own", consumer, launch, Hooks(on_failure=failures.append), restarts=2
        )
        supervisor.wait()
    assert (
        "made-up refusal" in failures[1].error
        and launch_times[2] - launch_times[1] >= 0.6
    )
    assert work.topic("out").read().count() == 1


def test_service_in_backoff_does_not_block_other_services_or_shutdown(
    spark, work, arrive
):
    received = queue.Queue()
    events = work.table("events", EVENT)
    raw = arrive(record(0, {"text": "a"}))
    hooks = Hooks(received.put, on_failure=received.put)
    with Supervisor(spark, events, Backoff(3_600)) as supervisor:
        for name, num_failures, expected in (
            ("paused", 1, "failure"),
            ("sound", 0, "batch"),
        ):
            launch = partial(
                services.relay,
                stage=make_flaky_step(num_failures),
                target=work.topic(name),
            )
            supervisor.start(
                name,
                make_continuous_consumer(work.consumer(name, raw)),
                launch,
                hooks,
                restarts=1,
            )
            assert received.get(timeout=TIMEOUT_SECONDS).event == expected
    logged = events.read().filter("service = 'paused'").orderBy("happened_at").collect()
    assert [row.event for row in logged] == ["start", "failure", "stop"]


def test_counts_are_reported_every_100_messages_and_stay_exact_across_restarts(
    spark, work, arrive
):
    reported = []

    def add_records(count: int) -> None:
        arrive(*[record(0, b"?")] * count, record(0, b"", transport_error="timed out"))

    def run_service(
        on_error=lambda *_: None,
        on_progress=lambda _, milestones: reported.extend(milestones),
    ):
        counts = MessageCounts(spark, work.path("counts"), on_progress)
        counters = [counts.of_group("store", "raw", "unused")]
        consumer = services.Consumer([raw], on_error, work.run(), counters)
        query = services.store(consumer, work.table())
        query.awaitTermination()
        return counts.read(), query

    raw = arrive(record(0, {"text": "a"}))
    add_records(249)
    _, query = run_service()
    assert reported == [100, 200]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 251
    add_records(50)
    for failing_hook in ("on_error", "on_progress"):
        with pytest.raises(StreamingQueryException):
            run_service(**{failing_hook: make_flaky_step(1)})
    add_records(120)
    log_df, _ = run_service()
    expected = [("raw", "progress", count) for count in (100, 200, 300, 400)]
    expected += [("raw", "total", 420), ("unused", "total", 0)]
    assert_same_rows(log_df.select("topic", "report", "messages"), expected)
    timestamps = [
        ts for _, ts in to_sorted_rows(log_df.select("messages", "reported_at"))
    ]
    assert timestamps == sorted(timestamps)
