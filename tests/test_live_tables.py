"""Tests for live tables across restarts and with late-arriving data. All posts are synthetic."""

from pathlib import Path

import pytest

from postsieve import schemas
from postsieve.sources.files import Location
from postsieve.sources.topics import FolderTopic
from postsieve.streaming import tweets
from postsieve.streaming.dashboards import (
    HourlyHateRate,
    TopicThroughput,
    TrendingHashtags,
)
from postsieve.streaming.latest import LatestPosts
from postsieve.streaming.offenders import OffenderAlerts, PostingSessions
from postsieve.streaming.replies import FlaggedReplies
from tests.builders import (
    at,
    land_parquet_file,
    messages,
    naive_timestamp,
    page,
    record,
    stored_post,
)
from tests.comparing import to_sorted_rows


@pytest.fixture
def stream_with(spark, tmp_path):
    """Return a helper that appends rows to a directory and opens a stream over all its files."""

    def append_and_stream(schema, *rows, name="in"):
        return Location(spark, land_parquet_file(tmp_path / name, schema, rows)).stream(
            schema
        )

    return append_and_stream


@pytest.fixture
def after(spark, work, stream_with):
    """Return a helper that appends input rows, restarts a live table and collects its rows."""

    def restart(table_cls, *rows, schema=schemas.STORED_POST):
        live_table = table_cls(spark, work.path("live"))
        live_table.follow(stream_with(schema, *rows), work.run()).awaitTermination()
        return to_sorted_rows(live_table.read())

    return restart


def test_late_record_is_counted_in_its_event_time_window(after):
    after(
        TopicThroughput,
        record(0, b"ab"),
        record(10**6, b""),
        schema=schemas.TOPIC_RECORD,
    )
    late_records = record(59, b"c"), record(1, b"d", transport_error="timed out")
    assert ("raw", naive_timestamp(), 2, 3, 1) in after(
        TopicThroughput, *late_records, schema=schemas.TOPIC_RECORD
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, work, after):
    after(TopicThroughput, record(0, b""), schema=schemas.TOPIC_RECORD)
    assert (
        "RocksDBStateStoreProvider"
        in Path(work.run().checkpoint, "offsets", "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_flagged_post_adds_and_updates_alerts(after):
    def make_flagged_posts(*hours):
        return [stored_post(created_at=at(hours=hour)) for hour in hours]

    def make_alert(hour, count, first_hour):
        return (
            "twitter",
            "ani",
            naive_timestamp(hours=hour),
            count,
            naive_timestamp(hours=first_hour),
        )

    assert after(OffenderAlerts, *make_flagged_posts(0, 23, 23, 24)) == []
    assert after(OffenderAlerts, *make_flagged_posts(24.5)) == [make_alert(24.5, 3, 23)]
    updated_alerts = [
        make_alert(23, 3, 0),
        make_alert(24, 3, 0.75),
        make_alert(24.5, 4, 0.75),
    ]
    assert (
        sorted(after(OffenderAlerts, *make_flagged_posts(0.75, 24))) == updated_alerts
    )


def test_late_post_merges_two_sessions(after):
    def make_post(minute, flagged=False):
        return stored_post(flagged, created_at=at(minutes=minute))

    assert len(after(PostingSessions, make_post(100, True), make_post(160))) == 2
    merged_session = (
        "twitter",
        "ani",
        naive_timestamp(minutes=100),
        naive_timestamp(minutes=160),
        3,
        1,
    )
    assert after(PostingSessions, make_post(130)) == [merged_session]


def test_late_posts_update_hashtag_ranking(after):
    def get_ranking_after(*texts):
        rows = after(
            TrendingHashtags,
            *[stored_post(text=text, created_at=at()) for text in texts],
        )
        return [row[1:] for row in rows if row[0] == naive_timestamp()]

    assert get_ranking_after("#a #A #b") == [(1, "#a", 1), (2, "#b", 1)]
    assert get_ranking_after("#b #0") == [(1, "#b", 2), (2, "#0", 1), (3, "#a", 1)]


@pytest.mark.parametrize("lateness", [None, "7 days"])
def test_deduplicates_tweets_across_restarts(work, stream_with, lateness):
    def publish_and_read_texts(*texts):
        base_tweet = {"lang": "id", "fetched_at": at(), "tweet_date": at()}
        stream_df = stream_with(
            schemas.TWEET, *[base_tweet | {"rendered_content": text} for text in texts]
        )
        query = tweets.publish_unique(
            stream_df, work.topic("raw"), work.run(), lateness=lateness
        )
        query.awaitTermination()
        return sorted(str(message["text"]) for message in messages(work.topic("raw")))

    assert publish_and_read_texts("a", "a", None) == ["None", "a"]
    assert publish_and_read_texts("a", None, "edited") == ["None", "a", "edited"]
    state_df = work.spark.read.load(work.run().checkpoint, "statestore")
    assert "string" not in state_df.schema.simpleString()


def test_reply_is_emitted_after_both_join_sides_arrive(
    spark, work, stream_with, moderator
):
    def run_stream(submission_times, comment_times):
        submission_page = page(1, *submission_times, permalink="/r/x/comments/t/")
        comment_page = page(
            1, *comment_times, permalink="/r/x/comments/t/1/", body="bodoh"
        )
        pages = {
            "submission": stream_with(
                schemas.SUBMISSION_PAGE, submission_page, name="submissions"
            ),
            "comment": stream_with(schemas.COMMENT_PAGE, comment_page, name="comments"),
        }
        replies = FlaggedReplies(spark, work.path("live"))
        replies.follow(pages, moderator, work.run()).awaitTermination()
        return replies

    def get_delays_after(submission_times, comment_times):
        return sorted(
            row[-1]
            for row in to_sorted_rows(
                run_stream(submission_times, comment_times).read()
            )
        )

    assert get_delays_after([], [99, 86_500, 86_501]) == []
    assert get_delays_after([100], []) == [86_400]
    assert get_delays_after([100], [100, 86_500]) == [0, 86_400]

    # Corrupt all existing output to verify that a batch for a different day does not read it.
    for output_file in Path(work.path("live")).rglob("*.parquet"):
        output_file.write_bytes(b"corrupted")
    run_stream([9_000_000], [9_000_007])
    latest_batch_dir = max(Path(work.path("live/replies")).glob("batch=*"))
    assert [
        row.delay_seconds for row in spark.read.parquet(str(latest_batch_dir)).collect()
    ] == [7]


def test_hourly_counts_accumulate_across_restarts(spark, work, tmp_path, moderator):
    for text in ("bodoh", "baik"):
        input_records = [record(0, {"text": text, "created_at": "2024-03-09 22:59:59"})]
        raw_topic = FolderTopic(
            spark,
            land_parquet_file(tmp_path / "in", schemas.TOPIC_RECORD, input_records),
            "raw",
        )
        hourly_rate = HourlyHateRate(spark, work.path("live"))
        hourly_rate.follow(
            work.consumer("main", raw_topic), moderator
        ).awaitTermination()
    assert to_sorted_rows(hourly_rate.read()) == [(None, naive_timestamp(), 2, 1, 0.5)]


def test_stale_version_does_not_overwrite_latest(spark, work, tmp_path):
    def upsert_and_read_texts(text, year):
        post = {
            "link": "l",
            "text": text,
            "injected_to_raw_at": f"{year}-01-01 00:00:00",
        }
        input_dir = land_parquet_file(
            tmp_path / "in", schemas.TOPIC_RECORD, [record(0, post, "result")]
        )
        latest_versions = LatestPosts(spark, work.path("live"))
        consumer = work.consumer("main", FolderTopic(spark, input_dir, "result"))
        latest_versions.follow(consumer).awaitTermination()
        return [row.text for row in latest_versions.read().collect()]

    assert upsert_and_read_texts("first", 2022) == ["first"]
    assert upsert_and_read_texts("edited", 2024) == ["edited"]
    assert upsert_and_read_texts("stale", 2023) == ["edited"]
