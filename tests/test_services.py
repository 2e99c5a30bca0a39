"""Tests for streaming services across stops, failures and restarts. All posts are synthetic."""

import json
import re
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.models.moderator import Moderator
from postsieve.operators import posts, records
from postsieve.plans import messaging, moderation
from postsieve.plans.catalog import PLANS
from postsieve.plans.dataset import WORKSPACES_KEY
from postsieve.reports import latency
from postsieve.sources.files import Location
from postsieve.sources.topics import FolderTopic, KafkaTopic
from postsieve.streaming import delivery, services
from postsieve.streaming.groups import (
    OffsetStore,
    ReaderGroups,
    Subscription,
    subscribed,
)
from tests import builders
from tests.builders import make_dataframe, messages, record
from tests.comparing import assert_same_rows, to_sorted_rows


def read_stored_texts(table) -> list[str]:
    return [text for (text,) in to_sorted_rows(table.read().select("text"))]


def fail(*_):
    raise OSError("made-up outage")


def test_unknown_keys_are_preserved_across_both_topics(work, arrive, moderator):
    post = {
        "text": "Bodoh bgt",
        "author": 7,
        "geo": {"x": None},
        "id": 2**63 - 1,
        "score": "x",
    }
    raw = arrive(record(0, post))
    cleaned = work.topic("preprocessed")
    result = work.topic("result")
    services.preprocess(
        work.consumer("a", raw), moderator.cleaner, cleaned
    ).awaitTermination()
    services.classify(
        work.consumer("b", cleaned), moderator.classifier, result
    ).awaitTermination()
    (message,) = messages(result)
    assert message.pop("injected_to_preprocessed_at") < message.pop(
        "injected_to_result_at"
    )
    assert message == {
        **post,
        "preprocessed_text": "bodoh banget",
        "is_hate_speech": True,
    }


def test_deeply_nested_values_and_huge_numbers_pass_through_all_services(
    work, arrive, moderator
):
    edge_cases = f'"deep":{"[" * 900}{"]" * 900},"far":1e400'
    raw = arrive(
        record(
            0, f'{{"text":"baik",{edge_cases},"extras":{{"long":{"1" * 41}}}}}'.encode()
        )
    )
    cleaned = work.topic("preprocessed")
    result = work.topic("result")
    services.preprocess(
        work.consumer("a", raw), moderator.cleaner, cleaned
    ).awaitTermination()
    services.classify(
        work.consumer("b", cleaned), moderator.classifier, result
    ).awaitTermination()
    services.store(work.consumer("c", result), work.table()).awaitTermination()
    expected = f'{{{edge_cases},"is_hate_speech":false,"long":{"1" * 41}}}'
    assert to_sorted_rows(work.table().read().select("extras")) == [(expected,)]


def test_crash_after_write_causes_no_duplicates_or_data_loss(work, arrive, moderator):
    consumer = work.consumer(
        "main", arrive(record(0, {"text": "a"}), record(1, b"\xff"))
    )
    failing_consumer = replace(consumer, on_error=fail)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        services.moderate(failing_consumer, moderator, work.table()).awaitTermination()
    assert read_stored_texts(work.table()) == ["a"]

    arrive(record(2, {"text": "b"}), record(3, {"text": "a"}))
    for _ in range(2):
        services.moderate(consumer, moderator, work.table()).awaitTermination()
    assert read_stored_texts(work.table()) == ["a", "a", "b"]
    dead_letters_df = work.dead_letters().read().select("msg_offset", "value", "reason")
    assert_same_rows(dead_letters_df, [(1, b"\xff", "bad_utf8")])


def test_streaming_supports_word_lists_and_models_too_large_to_broadcast(
    spark, work, arrive
):
    join_moderator = Moderator(
        builders.cleaner(spark, max_inline=0),
        builders.classifier(spark, max_broadcast=0),
    )
    raw = arrive(record(0, {"text": "yg bodoh bgt"}), record(1, {"text": ""}))
    services.moderate(
        work.consumer("main", raw), join_moderator, work.table()
    ).awaitTermination()
    assert to_sorted_rows(
        work.table().read().select("preprocessed_text", "extras")
    ) == [
        ("", '{"is_hate_speech":false}'),
        ("bodoh banget", '{"is_hate_speech":true}'),
    ]


@pytest.mark.parametrize("bound", [0, 100])
def test_streaming_moderation_matches_for_small_and_large_word_lists(
    spark, work, arrive, bound
):
    moderator = Moderator(
        builders.cleaner(spark, max_inline=bound),
        builders.classifier(spark, max_broadcast=bound),
    )
    texts = ["yg bodoh bgt Bodoh", "otw baik", "otw baik", "yg", "", None]
    raw = arrive(*(record(offset, {"text": text}) for offset, text in enumerate(texts)))
    stream_df = records.with_message(raw.stream()).select(
        "msg_offset", "headers", "message"
    )
    writer = moderator.judge(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        work.path("judged"), checkpointLocation=work.run().checkpoint
    ).awaitTermination()
    result_df = spark.read.parquet(work.path("judged")).drop("headers", "message")
    cleaned = ["bodoh banget bodoh", "di jalan baik", "di jalan baik", "", "", None]
    assert_same_rows(
        result_df, [(offset, text, offset == 0) for offset, text in enumerate(cleaned)]
    )


def test_three_running_services_process_new_post_end_to_end(work, arrive, moderator):
    def make_continuous_consumer(topic):
        consumer = work.consumer(topic.name, topic)
        return replace(
            consumer, run=replace(consumer.run, follow=True, poll_seconds=0.2)
        )

    raw = arrive()
    cleaned = work.topic("preprocessed")
    result = work.topic("result")
    queries = [
        services.store(make_continuous_consumer(result), work.table()),
        services.classify(
            make_continuous_consumer(cleaned), moderator.classifier, result
        ),
        services.preprocess(make_continuous_consumer(raw), moderator.cleaner, cleaned),
    ]
    try:
        arrive(record(0, {"text": "baru"}))
        deadline = time.monotonic() + 120
        while not work.table().location.children() and time.monotonic() < deadline:
            time.sleep(0.2)
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert read_stored_texts(work.table()) == ["baru"]


def test_continuous_service_uses_one_query_and_idles_without_batches(
    spark, work, arrive, tmp_path
):
    session = spark.newSession()
    consumer = work.consumer("main", FolderTopic(session, str(tmp_path / "in"), "raw"))
    continuous_consumer = replace(consumer, run=replace(consumer.run, follow=True))
    query = services.store(continuous_consumer, work.table())
    try:
        for expected_total, count in ((99, 99), (100, 1)):
            arrive(*[record(0, {"text": "a"})] * count)
            query.processAllAvailable()
            assert work.table().read().count() == expected_total
        commits = Location(spark, f"{consumer.run.checkpoint}/commits").children()
        assert not query.awaitTermination(2.5 * continuous_consumer.run.poll_seconds)
        assert (
            Location(spark, f"{consumer.run.checkpoint}/commits").children() == commits
        )
        assert (
            len(session.streams.active) == 1
            and continuous_consumer.run.poll_seconds <= 2
        )
    finally:
        query.stop()
    assert len(work.table().location.children()) == 2


def test_delayed_posts_increase_stage_tail_latency(work, arrive):
    def inject_delay(batch_df):
        sleep_expr = F.expr(
            "reflect('java.lang.Thread', 'sleep', if(msg_offset < 97, 0L, 200L))"
        )
        return posts.with_stage_timestamps(
            batch_df, "raw", clock=F.current_timestamp()
        ).withColumn("slept", sleep_expr)

    raw = arrive(*(record(offset, {"text": ""}) for offset in range(100)))
    cleaned = work.topic("preprocessed")
    services.relay(work.consumer("main", raw), inject_delay, cleaned).awaitTermination()
    latency_df = latency.stage_latency(
        posts.to_table_rows(cleaned.messages().select("message"))
    )
    (hop,) = latency_df.filter("hop = 'preprocess'").collect()
    assert hop.posts == 100 and hop.p99_ms > hop.p50_ms + 300


def test_consumer_groups_resume_independently(spark, work, arrive):
    raw = arrive(record(4, b""), record(9, b""), record(2, b"", partition_id=1))
    offsets = OffsetStore(spark, work.path("offsets"))
    delivered = []
    offsets.merge(
        make_dataframe(spark, schemas.GROUP_OFFSET, [("service", "raw", 0, 5)])
    )
    group_topics = [("service", "raw"), ("multiplier-0", "raw")]
    subscriptions = subscribed(spark, dict(group_topics))

    def consume() -> list[tuple]:
        def collect_batch(batch_df, _):
            delivered.extend(to_sorted_rows(batch_df.select("group_id", "msg_offset")))

        delivered.clear()
        groups = ReaderGroups.resume(offsets, subscriptions, raw, work.path("state"))
        groups.deliver(groups.seek(raw), collect_batch, work.run()).awaitTermination()
        return delivered

    assert consume() == [
        ("multiplier-0", 2),
        ("multiplier-0", 4),
        ("multiplier-0", 9),
        ("service", 9),
    ]
    assert ("service", "raw", 1, 3) in to_sorted_rows(offsets.read())
    assert consume() == []
    arrive(record(7, b"", partition_id=1))
    assert consume() == [("multiplier-0", 7), ("service", 7)]
    end_offsets = [(0, 10), (1, 8)]
    assert_same_rows(
        offsets.read(), [(*key, *end) for key in group_topics for end in end_offsets]
    )


def test_kafka_reader_seeks_to_group_offsets(spark, work):
    class StubKafkaTopic(KafkaTopic):
        """Three-partition topic stub whose stream() returns the starting offsets."""

        def ask_broker(self):
            return [("raw", 0, 3, 90), ("raw", 1, 7, 40), ("raw", 2, 60, 70)]

        def stream(self, starts=None):
            return json.loads(self.reader_options(True, starts)["startingOffsets"])

    raw = StubKafkaTopic(spark, "", "raw")
    offsets = OffsetStore(spark, work.path("offsets"))
    committed = [
        ("service", "raw", *position) for position in [(0, 50), (2, 10), (9, 1)]
    ]
    offsets.merge(make_dataframe(spark, schemas.GROUP_OFFSET, committed))
    subscriptions = subscribed(spark, {"service": "raw", "multiplier-0": "raw"})
    groups = ReaderGroups.resume(offsets, subscriptions, raw, work.path("state"))
    assert groups.seek(raw, "service") == {"raw": {"0": 50, "1": 40, "2": 60}}
    assert groups.seek(raw, "multiplier-0") == {"raw": {"0": 3, "1": 7, "2": 60}}


def test_folder_reader_pushes_down_committed_offset_filter(spark, work, arrive, capsys):
    arrive(*(record(offset, b"") for offset in range(50)))
    raw = arrive(record(50, b""), record(51, b""))
    offsets = OffsetStore(spark, work.path("offsets"))
    offsets.merge(
        make_dataframe(spark, schemas.GROUP_OFFSET, [("service", "raw", 0, 50)])
    )
    groups = ReaderGroups.resume(
        offsets, subscribed(spark, {"service": "raw"}), raw, work.folder
    )
    writer = groups.seek(raw).writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=work.run().checkpoint)
    query.awaitTermination()
    query.explain()
    assert re.search(r"PushedFilters: .*\(msg_offset,50\)", capsys.readouterr().out)
    assert query.lastProgress.numInputRows == 2


def test_committed_offsets_survive_checkpoint_loss(spark, work, arrive):
    raw = arrive(record(0, {"text": "read"}), record(1, {"text": "unread"}))
    offsets = OffsetStore(spark, work.path("offsets"))
    offsets.merge(
        make_dataframe(spark, schemas.GROUP_OFFSET, [("service", "raw", 0, 1)])
    )
    subscriptions = subscribed(spark, {"service": "raw"})
    for run_name in ("first", "second"):
        groups = ReaderGroups.resume(
            offsets, subscriptions, raw, work.run(run_name).checkpoint
        )
        consumer = work.consumer(run_name, Subscription(groups, "service", raw))
        services.store(consumer, work.table()).awaitTermination()
    assert read_stored_texts(work.table()) == ["unread"]


@pytest.mark.parametrize("plan", [messaging.route_errors, moderation.restart_services])
def test_plan_resumes_from_persistent_workspace(spark, small_tables, tmp_path, plan):
    session = spark.newSession()
    session.conf.set(WORKSPACES_KEY, str(tmp_path))
    first_result = to_sorted_rows(plan(session, small_tables))
    written_files = set(tmp_path.rglob("*.parquet"))
    assert first_result and to_sorted_rows(plan(session, small_tables)) == first_result
    assert set(tmp_path.rglob("*.parquet")) == written_files


@pytest.mark.parametrize(
    "name",
    [
        "replay_posts",
        "encode_messages",
        "custom_codec",
        "ingest_tweets",
        "ingest_all_sources",
    ],
)
def test_batch_plan_rerun_in_same_workspace_adds_no_duplicates(
    spark, small_tables, tmp_path, name
):
    session = spark.newSession()
    session.conf.set(WORKSPACES_KEY, str(tmp_path))
    assert (
        PLANS[name](session, small_tables).count()
        == PLANS[name](session, small_tables).count()
    )


def test_mirror_counts_retried_batch_once(spark, work, arrive):
    failed_record = record(2, b"x", transport_error="timed out")
    raw = arrive(record(0, b"\xffab"), record(1, None), failed_record)
    target = FolderTopic(spark, work.path("mirror"), None)
    idle_calls = []
    reports = work.table("reports", delivery.BATCH_REPORT)
    failures = work.table("failures", delivery.FAILURE)

    def report_and_fail(report_df, batch_key):
        reports.append(report_df, batch_key)
        fail()

    with pytest.raises(StreamingQueryException):
        delivery.mirror(raw.stream(), target, failures, work.run(), report_and_fail)
    delivery.mirror(
        raw.stream(),
        target,
        failures,
        work.run(),
        reports.append,
        lambda: idle_calls.append(1),
    )
    assert idle_calls
    assert_same_rows(reports.read(), [("raw", 2, 3, 1)])
    assert_same_rows(failures.read(), [("raw", 0, 2, "timed out")])
    assert_same_rows(
        target.read().select("topic", "value"), [("raw", b"\xffab"), ("raw", None)]
    )
