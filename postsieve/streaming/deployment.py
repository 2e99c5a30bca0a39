"""Run the three services under one supervisor and summarize their events."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.models.moderator import Moderator
from postsieve.sources.tables import Sink
from postsieve.sources.topics import Topic
from postsieve.streaming import services
from postsieve.streaming.services import Consumer
from postsieve.streaming.supervision import FAILURE, IDLE, START, Hooks, Supervisor

# Maps each service's consumer group to its input topic.
SERVICE_GROUPS = {
    "preprocessor": "raw",
    "analyzer": "preprocessed",
    "materializer": "result",
}


def start_services(
    supervisor: Supervisor,
    consumer_factory: Callable[[str, Topic], Consumer],
    topics: tuple[Topic, Topic, Topic],
    moderator: Moderator,
    table: Sink,
    hooks: Hooks = Hooks(),
    restarts: int = 0,
) -> None:
    """Start each service on its input topic. A failed service restarts without stopping the others.

    ``consumer_factory`` takes a service name and topic, and must return a consumer in follow mode.
    """
    _, preprocessed_topic, result_topic = topics
    start_fns = (
        partial(
            services.preprocess, cleaner=moderator.cleaner, target=preprocessed_topic
        ),
        partial(
            services.classify, classifier=moderator.classifier, target=result_topic
        ),
        partial(services.store, table=table),
    )
    for name, topic, start_fn in zip(SERVICE_GROUPS, topics, start_fns):
        supervisor.start(name, consumer_factory(name, topic), start_fn, hooks, restarts)


def service_summary(events: DataFrame) -> DataFrame:
    """Return start, failure and idle event counts, record totals and the last error per service."""
    event_type = F.col("event")
    count_columns = ("records_in", "records_out", "set_aside")
    return events.groupBy("service").agg(
        F.count_if(event_type == START).alias("starts"),
        F.count_if(event_type == FAILURE).alias("failures"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        F.count_if(event_type == IDLE).alias("idle_events"),
        F.max_by("error", F.when(event_type == FAILURE, F.col("happened_at"))).alias(
            "error"
        ),
    )
