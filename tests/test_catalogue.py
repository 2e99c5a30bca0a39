"""Test scheduled ingestion from a catalogue of landed files. All pages and tweets are synthetic."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from postsieve import schemas
from postsieve.jobs import ingest
from postsieve.jobs.ingest import FAILED_PAGE_SCHEMA, ForumFeed
from postsieve.operators.forum import COMMENT
from postsieve.sources.catalogue import PageCatalogue
from postsieve.sources.cursors import CursorStore
from postsieve.sources.landing import CORRUPT_RECORD
from tests.builders import at, make_dataframe, land_parquet_file, messages, page
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def landed(tmp_path):
    (landing_dir := tmp_path / "landed").mkdir()
    return landing_dir


def write(path, *lines: dict | str) -> None:
    serialized = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    path.write_text("\n".join(serialized))


def call(
    work, landing_dir, page_size: int | None = None, community: str = "indonesia"
) -> list[int]:
    """Run forum ingestion once and return the sorted timestamps of the records it published."""
    catalogue = work.catalogue({COMMENT: str(landing_dir)})
    cursors = CursorStore(work.spark, work.path(f"cursors-{community}"))
    feed = ForumFeed.from_catalogue(catalogue, cursors, community, page_size, [COMMENT])
    ingest.publish([feed], work.topic("raw"))
    return sorted(ts for (ts,) in feed.records.select("created_utc").collect())


def test_skips_files_before_cursor_or_beyond_current_page(work, landed):
    files = {name: landed / f"{name} [100%]*.json" for name in ("old", "next", "far")}
    write(files["old"], page(1, 10, 11))
    write(files["next"], page(2, 11, 12, 13))
    write(files["far"], page(3, 14, 15))
    write(landed / "further.json", page(4, 16, 17))
    assert call(work, landed, page_size=2) == [10, 11, 11]
    files["old"].unlink()
    (landed / "further.json").unlink()
    assert call(work, landed, page_size=2) == [12, 13]


def test_records_in_overlapping_files_are_ingested_exactly_once(work, landed):
    rng, timestamps = random.Random(1), []
    for i in range(8):
        file_timestamps = [i * 5 + rng.randint(1, 12) for _ in range(rng.randint(0, 6))]
        write(
            landed / f"{i}.json",
            page(i, *file_timestamps),
            page(99, 7, subreddit="other"),
        )
        timestamps += file_timestamps
    timestamps.sort()
    while timestamps:
        expected = [ts for ts in timestamps if ts <= timestamps[:7][-1]]
        assert call(work, landed, page_size=7) == expected
        timestamps = timestamps[len(expected) :]
    assert call(work, landed, page_size=7) == []
    assert call(work, landed, community="other") == [7] * 8


def test_each_failure_is_reported_once_even_after_a_crash(spark, work, landed):
    class FailingTable:
        def append(self, rows, key):
            raise OSError("made-up outage")

    failed_pages = work.table("failed_pages", FAILED_PAGE_SCHEMA)
    write(landed / "a.json", page(1, 5, status=503), "not json", page(2, 6, None))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        catalogue = PageCatalogue(spark, work.path("catalogue"))
        catalogue.update({COMMENT: str(landed)}, failed_pages, FailingTable())
    assert call(work, landed) == [6]
    write(landed / "b.json", page(3, 9, status=429))
    assert call(work, landed) == []
    assert_same_rows(failed_pages.read(), [(COMMENT, 1, 503), (COMMENT, 3, 429)])
    corrupt_df = work.table("unreadable_lines", CORRUPT_RECORD).read()
    assert to_sorted_rows(corrupt_df.select("line")) == [("not json",)]
    counts_df = catalogue.read().drop("kind", "file", "folder", "landed_day")
    assert_same_rows(counts_df, [(3, 1, 1, 1, 6, 6), (1, 1, 0, 0, None, None)])


def test_crash_before_cursor_advances_loses_no_records(work, tmp_path, monkeypatch):
    landing_dir = land_parquet_file(
        tmp_path / "pages.parquet", schemas.COMMENT_PAGE, [page(1, 5, body="kept")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CursorStore, "advance", lambda *_: 1 / 0)
        call(work, landing_dir)
    assert call(work, landing_dir) == [5]
    assert {message["text"] for message in messages(work.topic("raw"))} == {"kept"}


def test_page_ingestion_preserves_partition_columns(spark, work, tmp_path):
    pages_df = make_dataframe(
        spark, schemas.COMMENT_PAGE, [page(1, 5), page(2, 6, status=503)]
    )
    pages_df.write.partitionBy("status").parquet(
        landing_dir := str(tmp_path / "pages.parquet")
    )
    assert call(work, landing_dir) == [5]


def make_matching_tweet(text: str, **overrides) -> dict:
    return {
        "rendered_content": text,
        "lang": "id",
        "tweet_date": at(),
        "fetched_at": at(),
    } | overrides


def run_tweet_ingestion(work, landing_dir) -> list[str]:
    """Run tweet ingestion once and return the sorted texts published by all runs so far."""
    ingest.publish([work.tweet_feed(str(landing_dir))], work.topic("raw"))
    return sorted(message["text"] for message in messages(work.topic("raw")))


def test_each_tweet_file_is_read_by_only_one_run(work, landed):
    assert run_tweet_ingestion(work, landed) == []
    first_file = landed / "b [100%]*.json"
    write(
        first_file,
        make_matching_tweet("one"),
        "not json",
        make_matching_tweet("foreign", lang="en"),
    )
    assert run_tweet_ingestion(work, landed) == ["one"]
    write(first_file, make_matching_tweet("seen only if the file is opened again"))
    (landed / "late").mkdir()
    write(
        landed / "late" / "a.json",
        make_matching_tweet("one"),
        make_matching_tweet("two"),
    )
    assert (
        run_tweet_ingestion(work, landed)
        == run_tweet_ingestion(work, landed)
        == ["one", "one", "two"]
    )
    assert to_sorted_rows(work.unreadable_lines().read().select("line")) == [
        ("not json",)
    ]


def test_tweets_from_failed_run_or_arriving_mid_run_are_not_lost(work, landed):
    write(landed / "a.json", make_matching_tweet("early"), "not json")
    with pytest.raises(ZeroDivisionError):
        ingest.ingest([work.tweet_feed(str(landed))], lambda posts: 1 / 0)
    feed = work.tweet_feed(str(landed))
    write(landed / "b.json", make_matching_tweet("meanwhile"))
    ingest.publish([feed], work.topic("raw"))
    assert run_tweet_ingestion(work, landed) == ["early", "meanwhile"]
    assert work.unreadable_lines().read().count() == 1


def test_tweet_ingestion_preserves_partition_columns(spark, work, tmp_path):
    tweets_df = make_dataframe(
        spark,
        schemas.TWEET,
        [make_matching_tweet("own"), make_matching_tweet("foreign", lang="en")],
    )
    tweets_df.write.partitionBy("lang").parquet(
        landing_dir := str(tmp_path / "tweets.parquet")
    )
    assert run_tweet_ingestion(work, landing_dir) == ["own"]
