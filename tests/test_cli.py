"""End-to-end CLI tests, from landed files to output tables. All posts are synthetic."""

import json
import signal
import threading
import time

import pytest

from postsieve import schemas
from postsieve.cli import execute
from postsieve.cli.parser import build_parser
from postsieve.operators.forum import KINDS
from postsieve.sources.tables import AppendTable
from postsieve.sources.topics import FolderTopic
from postsieve.streaming.counting import MessageCounts
from postsieve.streaming.dashboards import HourlyHateRate, TopicThroughput
from postsieve.streaming.deployment import service_summary
from postsieve.streaming.latest import LatestPosts
from postsieve.streaming.offenders import PostingSessions
from postsieve.streaming.replies import FlaggedReplies
from tests.builders import (
    MODEL_TERMS,
    at,
    make_dataframe,
    land_parquet_file,
    messages,
    record,
    stored_post,
)
from tests.comparing import to_sorted_rows

INGEST_ARGS = "--tweets @tweets.json --comments @comments.json --cursors @cursors --dead-letters @dead"
WORD_LIST_ARGS = "--abbreviations @short.txt --stop-words @stop.txt"
EXPECTED_PREDICTIONS = [
    ("baik", '{"is_hate_speech":false}'),
    ("bodoh banget", '{"is_hate_speech":true}'),
]


@pytest.fixture
def postsieve(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    now = "2024-03-09T22:00:00Z"
    tweet = {
        "lang": "id",
        "rendered_content": "Bodoh bgt",
        "tweet_date": now,
        "fetched_at": now,
    }
    comment = {"body": "yang baik", "subreddit": "indonesia", "created_utc": 5}
    (tmp_path / "tweets.json").write_text(
        json.dumps({**tweet, "url": "t"}) + "\nnot json\n"
    )
    (tmp_path / "comments.json").write_text(
        json.dumps({"status": 200, "data": [comment]})
    )
    (tmp_path / "short.txt").write_text("bgt,banget\n")
    (tmp_path / "stop.txt").write_text("yang\n")
    land_parquet_file(tmp_path / "model", schemas.MODEL_TERM, MODEL_TERMS)

    def run_command(command: str) -> None:
        execute(
            spark,
            build_parser().parse_args(command.replace("@", f"{tmp_path}/").split()),
        )

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "posts"), schemas.STORED_POST)


def judged(table) -> list[tuple]:
    return to_sorted_rows(table.read().select("preprocessed_text", "extras"))


def test_pipeline_runs_as_separate_services(spark, tmp_path, postsieve, table):
    postsieve(f"ingest {INGEST_ARGS} --target @topics")
    service_args = (
        "--source @topics --dead-letters @dead --receipts @trace --checkpoint @progress"
    )
    postsieve(f"preprocess {service_args}/1 --target @topics {WORD_LIST_ARGS}")
    postsieve(f"classify {service_args}/2 --target @topics --model @model")
    postsieve(
        f"store {service_args}/3 --table @posts --offsets @offsets --group multiplier"
    )
    assert judged(table) == EXPECTED_PREDICTIONS
    assert spark.read.parquet(str(tmp_path / "dead/lines")).first().line == "not json"
    receipts_by_offset = spark.read.parquet(f"{tmp_path}/trace/receipts").groupBy(
        "partition_id", "msg_offset"
    )
    assert [row[-1] for row in receipts_by_offset.count().dropna().collect()] == [3, 3]


def test_redriven_post_is_moderated(tmp_path, postsieve, table):
    land_parquet_file(
        tmp_path / "raw",
        schemas.TOPIC_RECORD,
        [record(0, b'{"text": NaN, "text": "baik"}')],
    )
    service_args = "--source @raw --dead-letters @dead --checkpoint @progress"
    for _ in range(2):
        postsieve(
            f"moderate {service_args} --table @posts {WORD_LIST_ARGS} --model @model"
        )
        postsieve("redrive --dead-letters @dead --target @raw")
    assert judged(table) == EXPECTED_PREDICTIONS[:1]


def test_replayed_load_is_moderated_in_single_stream(postsieve, table):
    stream_args = "--dead-letters @dead --checkpoint @progress"
    postsieve(
        f"ingest-unique-tweets --tweets @tweets.js* --target @raw {stream_args}/1"
    )
    postsieve("replay --source @raw --target @copies --copies 2 --run-name trial")
    postsieve(
        f"moderate --source @copies {stream_args}/2 --table @posts {WORD_LIST_ARGS} --model @model"
    )
    assert (
        judged(table)
        == [("bodoh banget", '{"attempt":"trial","is_hate_speech":true}')] * 2
    )


def test_service_drains_pending_records_on_sigterm(tmp_path, postsieve, table):
    def add_post_and_send_sigterm():
        while not table.location.children():
            time.sleep(0.1)
        land_parquet_file(
            tmp_path / "result",
            schemas.TOPIC_RECORD,
            [record(1, {"text": "last"}, "result")],
        )
        signal.pthread_kill(threading.main_thread().ident, signal.SIGTERM)

    land_parquet_file(
        tmp_path / "result",
        schemas.TOPIC_RECORD,
        [record(0, {"text": "first"}, "result")],
    )
    threading.Thread(target=add_post_and_send_sigterm, daemon=True).start()
    stream_args = "--checkpoint @progress --follow --poll-seconds 86400"
    postsieve(
        f"store --source @result --table @posts --dead-letters @dead {stream_args}"
    )
    assert to_sorted_rows(table.read().select("text")) == [("first",), ("last",)]


def test_rescore_uses_newly_trained_model(spark, tmp_path, postsieve, table):
    postsieve(
        f"moderate-sources {INGEST_ARGS} --table @posts {WORD_LIST_ARGS} --model @model"
    )
    assert judged(table) == EXPECTED_PREDICTIONS
    flipped_examples = [(n, None, ["bodoh", "baik"][n % 2], n % 2) for n in range(20)]
    land_parquet_file(
        tmp_path / "labelled",
        schemas.LABELLED_POST,
        [*flipped_examples, (20, None, None, 1)],
    )
    postsieve(
        f"train --labelled @labelled --set-aside @aside {WORD_LIST_ARGS} --model @contrary"
    )
    postsieve(
        f"rescore --table @posts --output @rescored {WORD_LIST_ARGS} --model @contrary"
    )
    rescored_table = AppendTable(spark, str(tmp_path / "rescored"), schemas.STORED_POST)
    assert [extras for _, extras in judged(rescored_table)] == [
        extras for _, extras in EXPECTED_PREDICTIONS[::-1]
    ]
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 1


def shout(post: dict) -> list[dict]:
    return [post | {"text": f"{post['text']} bodoh bodoh"}]


def test_custom_stage_feeds_supervised_services(spark, tmp_path, postsieve, table):
    for target in ("raw", "again"):
        postsieve(f"ingest {INGEST_ARGS} --target @{target}")
    assert spark.read.parquet(str(tmp_path / "dead/lines")).count() == 1
    assert not list((tmp_path / "again").glob("batch=*"))
    service_args = "--dead-letters @dead --events @events --progress @counts --checkpoint @progress"
    postsieve(
        f"stage --source @raw --target @loud --code {__name__}:shout {service_args}/1"
    )
    output_args = "--target @topics --table @posts"
    postsieve(
        f"supervise --source @loud {output_args} {WORD_LIST_ARGS} --model @model {service_args}/2"
    )
    postsieve("compact --table @posts")
    assert [extras for _, extras in judged(table)] == ['{"is_hate_speech":true}'] * 2
    assert len(table.read().inputFiles()) == 1
    service_names = ["analyzer", "materializer", "preprocessor", "stage"]
    summary_df = service_summary(spark.read.parquet(str(tmp_path / "events")))
    counts_df = MessageCounts(spark, str(tmp_path / "counts")).read()
    for totals_df in (
        summary_df.select("service", "records_in"),
        counts_df.select("group_id", "messages"),
    ):
        assert to_sorted_rows(totals_df) == [(name, 2) for name in service_names]


def test_portable_model_is_served_without_word_lists(spark, tmp_path, postsieve):
    examples = [(n, None, ["baik", "banget"][n % 2], 2 * (n % 2)) for n in range(20)]
    land_parquet_file(tmp_path / "labelled", schemas.LABELLED_POST, examples)
    land_parquet_file(
        tmp_path / "raw", schemas.TOPIC_RECORD, [record(0, {"text": "yang BGT"})]
    )
    postsieve(
        f"train --labelled @labelled {WORD_LIST_ARGS} --model @portable --family portable"
    )
    command = "judge --source @raw --target @result --dead-letters @dead --checkpoint @progress"
    with pytest.raises(SystemExit, match="carries them"):
        postsieve(f"{command} --model @model")
    postsieve(f"{command} --model @portable")
    (message,) = messages(FolderTopic(spark, str(tmp_path / "result"), "result"))
    assert (message["preprocessed_text"], message["predicted_label"]) == ("banget", 2)


def test_backfills_table_and_rebuilds_topic(spark, tmp_path, postsieve, table):
    postsieve(f"ingest {INGEST_ARGS} --target @raw")
    postsieve(f"backfill --source @raw --table @posts {WORD_LIST_ARGS} --model @model")
    postsieve("rebuild-topic --table @posts --target @result")
    rebuilt_messages = messages(FolderTopic(spark, str(tmp_path / "result"), "result"))
    assert sorted(message["is_hate_speech"] for message in rebuilt_messages) == [
        False,
        True,
    ]


def test_republishing_overwrites_only_requested_day(spark, tmp_path, postsieve, table):
    rows = [stored_post(injected_to_db_at=at(hours=hours)) for hours in (1.9, 2)]
    for day_arg in ("", "--day 2024-03-10"):
        table.append(make_dataframe(spark, schemas.STORED_POST, rows))
        postsieve(f"publish-verdicts --table @posts --output @verdicts {day_arg}")
    verdicts_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert sorted((row.day.day, row.copies) for row in verdicts_df.collect()) == [
        (9, 1),
        (10, 2),
    ]


def test_track_commands_populate_live_tables(
    spark, tmp_path, postsieve, table, small_tables
):
    source_arg = f"--source {small_tables}/topic_records.parquet"
    page_args = " ".join(
        f"--{kind}s {small_tables}/{kind}_pages.parquet" for kind in KINDS
    )
    scoring_args = f"--dead-letters @dead {WORD_LIST_ARGS} --model {small_tables}/model_terms.parquet"
    table.append(
        make_dataframe(spark, schemas.STORED_POST, [stored_post(created_at=at())])
    )
    commands = {
        TopicThroughput: "track-throughput --source @mirror",
        HourlyHateRate: f"track-hate-rate {source_arg} {scoring_args}",
        LatestPosts: f"track-latest {source_arg} --table @posts --dead-letters @dead",
        PostingSessions: "track-table sessions --table @posts",
        FlaggedReplies: f"track-replies {page_args} {scoring_args}",
    }
    postsieve(
        f"mirror {source_arg} --target @mirror --output @log --checkpoint @progress/mirror"
    )
    for table_cls, command in commands.items():
        postsieve(
            f"{command} --output @{table_cls.__name__} --checkpoint @progress/{table_cls.__name__}"
        )
        assert (
            not table_cls(spark, str(tmp_path / table_cls.__name__)).read().isEmpty()
        ), command


def test_runs_plan_by_name(spark, tmp_path, postsieve, small_tables):
    postsieve(f"run daily_hate_rate --data {small_tables} --output @report")
    assert "rate_7d" in spark.read.parquet(str(tmp_path / "report")).columns


@pytest.mark.parametrize(
    "line",
    [
        "ingest --target @raw --dead-letters @dead",
        "ingest --comments @comments.json --target @raw --dead-letters @dead",
        "replay --source @raw --target @copies --copies 0",
        "run no_such_plan --data @tables",
    ],
)
def test_rejects_invalid_arguments(postsieve, line):
    with pytest.raises(SystemExit):
        postsieve(line)
