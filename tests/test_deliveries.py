"""Tests for delivery receipts and dead-letter redrive. All posts, valid or not, are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from postsieve import schemas
from postsieve.jobs.redrive import RedriveStore
from postsieve.operators import records
from postsieve.plans import messaging_sql
from postsieve.sources.reporting import DeliveryReporter
from postsieve.sources.topics import FolderTopic
from postsieve.streaming import services
from postsieve.streaming.tracing import Tracer
from tests.builders import make_dataframe, land_parquet_file, messages, record
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def fail(*_):
    raise OSError("made-up outage")


def test_publish_reports_delivery_successes_and_failures(spark, work, monkeypatch):
    reports, topic = [], work.topic("raw")
    reporter = DeliveryReporter(
        lambda df, _: reports.extend(df.collect()), work.path("outbox")
    )
    reporter.topic(topic).publish(
        make_dataframe(spark, "text string", [("a",), ("b",)])
    )
    monkeypatch.setattr(topic, "append", fail)
    with pytest.raises(OSError):
        reporter.topic(topic).publish(make_dataframe(spark, "text string", [("c",)]))
    actual = sorted(
        (json.loads(row.value)["text"], row.error, bool(row.confirmed_at))
        for row in reports
    )
    assert actual == [
        ("a", None, True),
        ("b", None, True),
        ("c", "made-up outage", False),
    ]


def test_receipts_match_table_after_write_failures(spark, work, tmp_path, monkeypatch):
    input_records = [record(7, {"text": "a", "link": "l"})]
    raw_topic = FolderTopic(
        spark,
        land_parquet_file(tmp_path / "in", schemas.TOPIC_RECORD, input_records),
        "raw",
    )
    tracer = Tracer(spark, work.path("trace"))
    table = work.table()

    def run_store_service() -> None:
        services.store(
            work.consumer("main", raw_topic), tracer.table(table)
        ).awaitTermination()

    for failing_sink in (table, tracer.receipts):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(failing_sink, "append", fail)
            run_store_service()
        assert tracer.receipts.read().isEmpty()
    run_store_service()
    stored_df = table.read().selectExpr("7L", "'db'", "link", "injected_to_db_at")
    receipts_df = tracer.receipts.read().select(
        "msg_offset", "target", "link", "stamped_at"
    )
    assert_same_rows(receipts_df, stored_df)
    (failure,) = tracer.failures.read().collect()
    assert (json.loads(failure.message)["text"], failure.error) == (
        "a",
        "made-up outage",
    )


@pytest.mark.parametrize("plan, dataset", [("trace_posts", "sample")])
def test_timestamps_are_per_post_and_increase_across_stages(result_of, plan, dataset):
    traces = {}
    timestamp_counts = Counter()
    receipts = to_sorted_rows(result_of(plan, dataset))
    for partition, offset, target, reason, *_, stamped_at, confirmed_at in receipts:
        assert (
            stamped_at is confirmed_at is None if reason else stamped_at <= confirmed_at
        )
        if not reason:
            traces.setdefault((partition, offset), {})[target] = stamped_at
            timestamp_counts[target, stamped_at] += 1
    assert all(
        trace["preprocessed"] < trace["result"] < trace["db"]
        for trace in traces.values()
    )
    assert max(timestamp_counts.values()) < 10


def test_redrive_publishes_only_recoverable_records_exactly_once(
    spark, work, monkeypatch
):
    expected_reasons = {
        b'{"text": 1, "text": "NaN", "g": [{"x": 1, "x": -Infinity}, NaN, 1e400]}': None,
        b'{"text": "a", "text": Infinity}': "no_text",
        b"NaN": "not_object",
        b'{"text": "a", "n": -NaN}': "bad_json",
        b'{"text": "a", "n": NaN': "bad_json",
        b"{'text': 'a'}": "bad_json",
        b"\xff": "bad_utf8",
    }
    input_df = make_dataframe(
        spark,
        schemas.TOPIC_RECORD,
        [record(*args) for args in enumerate(expected_reasons)] * 2,
    )
    dead_letters_df = records.dead_letters(records.validate_records(input_df))
    redrive = RedriveStore(spark, work.path("redrive"))
    topics = FolderTopic(spark, work.path("topics"), None)

    def publish_and_fail(df, key):
        FolderTopic.append(topics, df, key)
        fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(topics, "append", publish_and_fail)
        redrive.run(dead_letters_df.filter("msg_offset < 3"), topics)
    for _ in range(2):
        redrive.run(dead_letters_df, topics)
    assert messages(topics) == [{"text": "NaN", "g": [{"x": None}, None, 1e400]}]
    assert_same_rows(
        redrive.outcomes().select("value", "reason_after"),
        list(expected_reasons.items()),
    )
    unrecoverable_df = (
        dead_letters_df.filter("msg_offset > 0")
        .select("msg_offset", "value", "reason")
        .distinct()
    )
    assert_same_rows(
        redrive.remaining().select(unrecoverable_df.columns), unrecoverable_df
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("plan", ["redrive_dead_letters"])
def test_redrive_matches_lenient_json_parser(result_of, folders, plan, dataset):
    dead_letters_sql = f"FROM ({messaging_sql.ROUTE_ERRORS}) NATURAL JOIN topic_records WHERE reason NOTNULL"
    expected = []
    for dead_letter in run_sql(folders[dataset], dead_letters_sql).to_pylist():
        try:
            post = json.loads(
                (dead_letter["value"] or b"").decode(), parse_constant=lambda _: None
            )
        except ValueError:
            post = None
        required_field = records.REQUIRED_FIELD_BY_TOPIC.get(dead_letter["topic"])
        is_recovered = (
            dead_letter["reason"] == "bad_json"
            and isinstance(post, dict)
            and (required_field is None or isinstance(post.get(required_field), str))
            and isinstance(post.get("extras"), dict | None)
        )
        text = (
            post["text"] if is_recovered and isinstance(post.get("text"), str) else None
        )
        record_id = (
            dead_letter["topic"],
            dead_letter["partition_id"],
            dead_letter["msg_offset"],
        )
        expected.append((*record_id, dead_letter["reason"], is_recovered, text))
    actual = [
        (*row[:4], row[4] is None, row[6])
        for row in to_sorted_rows(result_of(plan, dataset))
    ]
    assert sorted(actual) == sorted(expected) and any(row[4] for row in actual)
