"""Tests for batch job output and idempotency. All posts are synthetic."""

import json
import logging

import pytest

from postsieve import schemas
from postsieve.jobs import ingest, replay, upkeep
from postsieve.jobs.ingest import ForumFeed, TweetFeed
from postsieve.operators import posts
from postsieve.operators.tweets import TweetSearch
from postsieve.sources.cursors import CursorStore
from postsieve.sources.topics import FolderTopic
from tests.builders import (
    at,
    make_dataframe,
    land_parquet_file,
    messages,
    page,
    record,
    stored_post,
)
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def cursors(spark, work):
    return work.cursors(
        make_dataframe(spark, schemas.CURSOR, [("comment", 10), ("poll", 7)])
    )


def comments(spark, *pages):
    return {"comment": make_dataframe(spark, schemas.COMMENT_PAGE, pages)}


def test_published_tweet_contains_all_message_fields(spark, work):
    base_tweet = {"fetched_at": at(seconds=10), "lang": "ms"}
    tweet_rows = [
        {**base_tweet, "tweet_date": at(seconds=second)} for second in (4.999999, 5)
    ]
    search = TweetSearch(language="ms", look_back_seconds=5)
    ingest.publish(
        [TweetFeed(make_dataframe(spark, schemas.TWEET, tweet_rows), search)],
        work.topic("raw"),
    )
    (message,) = messages(work.topic("raw"))
    assert message.pop("injected_to_raw_at")
    assert message == {
        **dict.fromkeys(["text", "author", "link"]),
        "created_at": "2024-03-09 22:00:05",
        "social_media": "twitter",
        "type": "twitter-tweet",
        "extras": {},
    }


def test_incremental_runs_publish_each_record_once(spark, work, cursors, caplog):
    pages = comments(
        spark, page(1, 13, 10, 12), page(2, 11, 12, None), page(3, 99, status=503)
    )
    progress = []
    with caplog.at_level(logging.WARNING):
        for _ in range(3):
            ingest.publish(
                [ForumFeed.open(pages, cursors, page_size=2)], work.topic("raw")
            )
            progress.append(
                (len(messages(work.topic("raw"))), cursors.values()["comment"])
            )
    assert progress == [(3, 12), (4, 13), (4, 13)]
    assert_same_rows(cursors.read(), [("comment", 13), ("poll", 7)])
    assert "comment page 3, which failed with status 503" in caplog.text


def test_every_failed_page_is_reported(spark, work, cursors):
    failed_pages = work.table("failed", ingest.FAILED_PAGE_SCHEMA)
    pages = comments(
        spark, *(page(number, 11, status=399 + number) for number in range(31))
    )
    ForumFeed.open(pages, cursors, failed_pages=failed_pages)
    assert_same_rows(
        failed_pages.read(),
        [("comment", number, 399 + number) for number in range(1, 31)],
    )


def test_cursor_does_not_advance_on_write_failure(spark, cursors):
    def fail_write(_):
        raise OSError("the topic is down")

    with pytest.raises(OSError):
        ingest.ingest(
            [ForumFeed.open(comments(spark, page(1, 11)), cursors)], fail_write
        )
    assert cursors.values() == {"comment": 10, "submission": 0}


def test_missing_cursor_store_defaults_to_zero(spark, work):
    assert CursorStore(spark, work.path("nothing")).values() == {
        "comment": 0,
        "submission": 0,
    }


def test_cursor_recovery_is_idempotent(spark, cursors):
    pages = comments(spark, page(1, 5, 20, 15))
    assert ("comment", 10, 2, 20) in to_sorted_rows(
        ingest.recover_cursors(pages, cursors)
    )
    assert ("comment", 20, 0, 20) in to_sorted_rows(
        ingest.recover_cursors(pages, cursors)
    )
    assert_same_rows(cursors.read(), [("comment", 20), ("poll", 7)])


def test_posts_without_text_are_dead_lettered(spark, work, cursors, moderator):
    feed = ForumFeed.open(
        comments(spark, page(1, 11, body="Bodoh bgt"), page(2, 12)), cursors
    )
    ingest.moderate([feed], moderator, work.table(), work.dead_letters())
    stored_df = work.table().read().select("preprocessed_text", "extras")
    assert_same_rows(stored_df, [("bodoh banget", '{"is_hate_speech":true}')])
    (dead_letter,) = work.dead_letters().read().collect()
    assert (dead_letter.reason, json.loads(dead_letter.value)["text"]) == (
        "no_text",
        None,
    )
    assert cursors.values()["comment"] == 12


def test_replay_into_source_topic_terminates(spark, work):
    raw_topic = work.topic("raw")
    raw_topic.publish(make_dataframe(spark, "text string, likes int", [("a", 3)]))
    replay.replay(raw_topic, raw_topic, copies=2)
    actual = sorted(
        (message["likes"], json.dumps(message.get("extras")))
        for message in messages(raw_topic)
    )
    assert actual == [(3, "null"), (3, '{"attempt": null}'), (3, '{"attempt": null}')]


def test_rescoring_is_idempotent(spark, moderator):
    rows = [
        stored_post(text="baik", extras='{"z": [null], "is_hate_speech": "true"}'),
        stored_post(text="bodoh", extras="unreadable"),
        stored_post(text=None, preprocessed_text="old", extras='{"b": 1,  "a": 2}'),
    ]
    rescored_df = upkeep.rescored(
        make_dataframe(spark, schemas.STORED_POST, rows), moderator
    )
    assert to_sorted_rows(rescored_df.select("preprocessed_text", "extras")) == [
        ("baik", '{"is_hate_speech":false,"z":[null]}'),
        ("bodoh", '{"is_hate_speech":true}'),
        ("old", '{"b": 1,  "a": 2}'),
    ]
    assert_same_rows(upkeep.rescored(rescored_df, moderator), rescored_df)


def test_backfill_is_idempotent(spark, work, tmp_path, moderator):
    links = ["known", "lost", "lost", None, 5]
    input_records = [
        record(n, {"text": str(n), "link": link}) for n, link in enumerate(links)
    ]
    raw_topic = FolderTopic(
        spark,
        land_parquet_file(tmp_path / "raw", schemas.TOPIC_RECORD, input_records),
        "raw",
    )
    table = work.table()
    table.append(
        make_dataframe(
            spark, schemas.STORED_POST, [stored_post(link="known"), stored_post()]
        )
    )
    for _ in range(2):
        upkeep.backfill(raw_topic, table.read(), moderator, table)
    expected = [("known", None), (None, None), ("lost", "1")]
    assert_same_rows(table.read().select("link", "text"), expected)


def test_table_round_trips_through_rebuilt_topic(spark, work):
    rows = [
        stored_post(
            text="a",
            created_at=at(),
            injected_to_raw_at=at(microseconds=7),
            extras=extras,
        )
        for extras in ('{"geo":{"x":null},"is_hate_speech":1}', "{}")
    ]
    stored_df = make_dataframe(spark, schemas.STORED_POST, rows)
    upkeep.rebuild_topic(stored_df, work.topic("result"))
    restored_df = posts.to_table_rows(work.topic("result").usable_posts())
    assert_same_rows(
        restored_df.drop("injected_to_db_at"), stored_df.drop("injected_to_db_at")
    )
