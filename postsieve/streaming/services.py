"""Streaming services that process posts from the raw topic into the post table.

    raw -> preprocess -> preprocessed -> classify -> result -> store -> table

Each service can run independently, or ``moderate`` can run all three stages in a single query.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.models import moderator as stages
from postsieve.models.classifiers import Classifier
from postsieve.models.moderator import Moderator
from postsieve.operators import posts, records
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.frames import cached, union_all
from postsieve.operators.python_stages import PostTransform, apply_transform
from postsieve.sources.tables import Sink
from postsieve.sources.topics import Source, Topic
from postsieve.streaming.counting import BatchCounter, tallied
from postsieve.streaming.runs import BatchHandler, Run

Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Consumer:
    """Reads ``sources``, which must share one codec, and routes invalid records to ``on_error``.

    The counters in ``tallies`` run on each batch after validation, so ``reason`` is available.
    """

    sources: Sequence[Source]
    on_error: BatchHandler
    run: Run
    tallies: Sequence[BatchCounter] = ()

    def start(self, on_posts: BatchHandler) -> StreamingQuery:
        """Call ``on_posts`` with each batch's valid posts, then acknowledge the batch."""

        def process_batch(batch: DataFrame, batch_key: str) -> None:
            validated_df = records.validate_records(batch, self.sources[0].codec)
            # Valid records no longer need their raw bytes; dropping them halves the cached data.
            validated_df = validated_df.withColumn(
                "value", F.when(F.isnotnull("reason"), F.col("value"))
            )
            with tallied(validated_df, self.tallies, batch_key):
                on_posts(records.usable(validated_df), batch_key)
                self.on_error(records.dead_letters(validated_df), batch_key)
                for index, source in enumerate(self.sources):
                    source.acknowledge(validated_df.filter(F.col("_source") == index))

        streams = [
            source.stream().withColumn("_source", F.lit(index))
            for index, source in enumerate(self.sources)
        ]
        return self.run.start(union_all(streams), process_batch)


def relay(consumer: Consumer, stage: Stage, target: Topic) -> StreamingQuery:
    """Apply ``stage`` to each batch and publish its output: zero or more posts per input post."""
    return consumer.start(lambda batch, key: target.publish(stage(batch), key))


def relay_code(
    consumer: Consumer, code: PostTransform, target: Topic
) -> StreamingQuery:
    """Apply the Python function ``code`` to each post and publish it; see ``apply_transform``.

    Posts that cause an exception go to the consumer's ``on_error`` with a separate batch key.
    """

    def process_batch(batch: DataFrame, batch_key: str) -> None:
        results = apply_transform(batch, code)
        with cached(results.rows):
            target.publish(results.posts(), batch_key)
            consumer.on_error(results.failures(), f"{batch_key}-raised")

    return consumer.start(process_batch)


def preprocess(consumer: Consumer, cleaner: Cleaner, target: Topic) -> StreamingQuery:
    """Add cleaned text to each post and publish it."""
    return relay(consumer, lambda batch: stages.preprocess(batch, cleaner), target)


def classify(
    consumer: Consumer, classifier: Classifier, target: Topic
) -> StreamingQuery:
    """Classify each post and publish it with its verdict, whether or not it is flagged."""
    return relay(consumer, lambda batch: stages.classify(batch, classifier), target)


def judge(consumer: Consumer, moderator: Moderator, target: Topic) -> StreamingQuery:
    """Clean and classify raw posts, and publish each with its verdict, class and probability."""

    def clean_and_classify(batch: DataFrame) -> DataFrame:
        cleaned_df = posts.with_stage_timestamps(
            stages.preprocess(batch, moderator.cleaner), "preprocessed"
        )
        return stages.classify(cleaned_df, moderator.classifier, in_detail=True)

    return relay(consumer, clean_and_classify, target)


def store(consumer: Consumer, table: Sink) -> StreamingQuery:
    """Append each post to the table."""
    return _stream_to_table(consumer, posts.to_table_rows, table)


def moderate(consumer: Consumer, moderator: Moderator, table: Sink) -> StreamingQuery:
    """Clean, classify and store posts in one pass, without intermediate topics or shuffles."""
    return _stream_to_table(consumer, moderator.to_table_rows, table)


def _stream_to_table(
    consumer: Consumer, to_rows: Callable[..., DataFrame], table: Sink
) -> StreamingQuery:
    """Append each batch with its lineage columns, which the sink may report but does not store."""
    return consumer.start(
        lambda batch, key: table.append(
            to_rows(batch, table.schema, keep=records.LINEAGE_COLUMNS), key
        )
    )
