"""Command-line interface, run with ``python -m postsieve <command>`` or ``spark-submit``."""

import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from postsieve.cli.parser import build_parser
from postsieve.cli.wiring import Wiring
from postsieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postsieve").setLevel(logging.INFO)
    execute(build_session(dict(options.conf)), options)


def execute(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command. With ``--follow``, drain pending input before exiting."""
    if getattr(options, "follow", False):
        with _stop_streams_on_signal(spark):
            options.command(Wiring(spark, options))
        options = Namespace(**{**vars(options), "follow": False})
    options.command(Wiring(spark, options))


@contextmanager
def _stop_streams_on_signal(spark: SparkSession) -> Iterator[None]:
    """Stop streaming queries on SIGINT or SIGTERM, including any that start after the signal."""
    finished = threading.Event()

    def stop_streams() -> None:
        while not finished.wait(0.1):
            for query in spark.streams.active:
                query.stop()

    # The signal handler interrupts a JVM call, so its own JVM calls must run on a separate thread.
    shutdown_thread = threading.Thread(target=stop_streams)

    def handle_signal(*_) -> None:
        if shutdown_thread.ident is None:
            shutdown_thread.start()

    old_handlers = {
        sig: signal.signal(sig, handle_signal)
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
        finished.set()
        if shutdown_thread.is_alive():
            shutdown_thread.join()
