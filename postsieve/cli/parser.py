"""The commands and their options."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from functools import partial

from postsieve.cli import commands
from postsieve.cli.wiring import PASSWORD_ENV_VAR
from postsieve.jobs.compaction import MAX_ROWS_PER_FILE
from postsieve.jobs.train import TRAINERS
from postsieve.operators import forum
from postsieve.operators.tweets import TweetSearch
from postsieve.plans.catalog import PLANS
from postsieve.streaming.supervision import Backoff

OptionAdder = Callable[[argparse.ArgumentParser], object]

_DESCRIPTION = """\
Hate-speech moderation of social-media posts on Spark.

A topic is a folder or kafka://host:port. A table is a folder or a jdbc: URL.
Input whose name ends in .parquet is read as Parquet; other landed input is
JSON lines, and other word lists are plain text."""


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    plain = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="postsieve", description=_DESCRIPTION, **plain
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *groups: OptionAdder, epilog: str | None = None) -> None:
        name = run.__name__.replace("_", "-")
        about = inspect.getdoc(run)
        sub = subparsers.add_parser(
            name, help=about, description=about, epilog=epilog, **plain
        )
        sub.set_defaults(command=run)
        for add in (*groups, _connections):
            add(sub)

    source = _option("--source", "where the topic to read is", required=True)
    target = _option("--target", "where the topic to publish to is", required=True)
    table = _option("--table", "the post table", required=True)
    model = _option("--model", "the saved model", required=True)
    output = _option("--output", "the folder to write to", required=True)
    dead_letters = _option(
        "--dead-letters", "the folder for unusable input", required=True
    )
    day = _option("--day", "only this day, as yyyy-MM-dd", type=date.fromisoformat)
    tracker = _option("tracker", "what to keep", choices=commands.TABLE_TRACKERS)
    receipts = _option(
        "--receipts", "a folder for one delivery receipt per post and hand-over"
    )
    watched = (source, dead_letters, _streaming, _watching)
    service = (*watched, _reader_group)
    own_lists = partial(_word_lists, required=False)
    judging = (own_lists, model)
    lists_of = _option("--model", "a model whose word lists to use")
    landed = (
        partial(_tweets, required=False),
        partial(_pages, required=False),
        _cursors,
    )

    command(commands.ingest, *landed, target, dead_letters)
    command(commands.ingest_unique_tweets, _tweets, target, dead_letters, _streaming)
    command(commands.preprocess, *service, receipts, target, own_lists, lists_of)
    command(commands.classify, *service, receipts, target, model)
    command(commands.judge, *service, receipts, target, *judging)
    command(commands.store, *service, receipts, table)
    command(commands.moderate, *service, receipts, table, *judging)
    command(commands.supervise, *watched, target, table, *judging)
    command(commands.stage, *service, target, _own_code)
    command(commands.moderate_sources, *landed, table, dead_letters, *judging)
    command(commands.replay, source, target, _load_run)
    command(commands.redrive, dead_letters, target)
    command(commands.mirror, source, target, output, _streaming)
    command(commands.train, _word_lists, model, _training)
    command(commands.rescore, table, output, *judging)
    command(commands.backfill, source, table, *judging)
    command(commands.compact, table, _file_limit)
    command(commands.publish_verdicts, table, output, day)
    command(commands.rebuild_topic, table, target)
    command(commands.track_throughput, source, output, _streaming)
    command(commands.track_hate_rate, *service, output, *judging)
    command(commands.track_latest, *service, table, output)
    command(commands.track_table, tracker, table, output, _streaming)
    command(commands.track_replies, _pages, output, dead_letters, _streaming, *judging)
    listing = (
        f"  {name}: {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in PLANS.items()
    )
    command(commands.run, _plan, epilog="\n".join(["plans:", *listing]))
    return parser


def _option(flag: str, about: str, **settings) -> OptionAdder:
    return lambda parser: parser.add_argument(flag, help=about, **settings)


def _pair(text: str) -> tuple[str, str]:
    key, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, not {text!r}"
        )
    return int(text)


def _connections(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("connections")
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "KEY=VALUE"}
    group.add_argument("--conf", help="a Spark setting", **pairs)
    group.add_argument(
        "--kafka-option", help="an option of the Kafka connector", **pairs
    )
    password = f"the password is read from ${PASSWORD_ENV_VAR}"
    group.add_argument("--jdbc-option", help=f"a JDBC option; {password}", **pairs)
    group.add_argument(
        "--jdbc-table", default="posts", help="the table's name in the database"
    )


def _streaming(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for the stream's progress"
    )
    parser.add_argument(
        "--follow", action="store_true", help="keep running when all is read"
    )
    parser.add_argument(
        "--poll-seconds", type=float, help="the time between looks for new input"
    )


def _reader_group(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--offsets", help="an offset table to start from and to commit to"
    )
    parser.add_argument(
        "--group", help="the reader group in it; by default the command's name"
    )


def _watching(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--events", help="a folder for starts, batches, idle spells and failures"
    )
    parser.add_argument(
        "--progress", help="a folder for each group's running count of messages"
    )
    parser.add_argument(
        "--restarts", type=_positive, default=0, help="failures allowed in a row"
    )
    about = "the pause before a restart; it doubles with each failure in a row"
    parser.add_argument(
        "--restart-seconds", type=float, default=Backoff.first_seconds, help=about
    )


def _own_code(parser: argparse.ArgumentParser) -> None:
    about = "module:function, from one post as a dict to any number of them"
    parser.add_argument("--code", type=pkgutil.resolve_name, required=True, help=about)
    parser.add_argument(
        "--topic", default="raw", help="the topic's name in source and target"
    )


def _file_limit(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-rows", type=_positive, default=MAX_ROWS_PER_FILE, help="per file"
    )


def _word_lists(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--abbreviations", required=required, help="lines of token,expansion"
    )
    parser.add_argument("--stop-words", required=required, help="one word per line")
    parser.add_argument(
        "--strip-retweet-marker", action="store_true", help="remove RT first"
    )


def _tweets(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--tweets", required=required, help="landed tweets")
    parser.add_argument(
        "--language", default=TweetSearch.language, help="the wanted language tag"
    )
    parser.add_argument(
        "--look-back-seconds",
        type=_positive,
        default=TweetSearch.look_back_seconds,
        help="how old a tweet may be when it is fetched",
    )


def _pages(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--submissions", required=required, help="landed pages of submissions"
    )
    parser.add_argument(
        "--comments", required=required, help="landed pages of comments"
    )


def _cursors(parser: argparse.ArgumentParser) -> None:
    about = "the cursor table; pages need it, and with it each file of tweets is taken only once"
    parser.add_argument("--cursors", help=about)
    parser.add_argument(
        "--community", default=forum.COMMUNITY, help="the wanted subreddit"
    )
    parser.add_argument(
        "--page-size", type=_positive, help="take one page, not all that is unread"
    )


def _load_run(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--copies", type=_positive, default=1, help="copies of each post"
    )
    parser.add_argument("--run-name", help="the tag of the copies; JSON null if unset")


def _training(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--labelled", required=True, help="the Parquet table of labelled posts"
    )
    parser.add_argument("--set-aside", help="the folder for rows without text or label")
    families = [*TRAINERS, commands.TUNED, commands.PORTABLE]
    parser.add_argument("--family", choices=families, default="linear")


def _plan(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
