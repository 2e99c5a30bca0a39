"""Join submission and comment streams to find flagged replies in a thread's first 24 hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.functions import times
from postsieve.models.moderator import Moderator
from postsieve.operators import forum
from postsieve.operators.frames import Lookup, join_null_safe
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.schemas import LONG, STRING
from postsieve.scratch import checkpoint_dataframe
from postsieve.sources.files import BATCH_PREFIX, Location
from postsieve.sources.tables import AppendTable
from postsieve.streaming.runs import Run

_SALT_BUCKETS_PER_THREAD = 16


class FlaggedReplies:
    """Joins flagged comments to their parent submission, regardless of arrival order.

    Either side can be arbitrarily late, so no watermark could safely evict the state of a
    stream-stream join. Seen records are stored in a table partitioned by day instead, and each
    batch reads only the partitions that can contain matches.
    """

    SEEN = schemas.struct(
        kind=STRING,
        thread=STRING,
        permalink=STRING,
        author=STRING,
        created_utc=LONG,
        day=LONG,
    )
    REPLY = schemas.struct(
        thread=STRING,
        comment_permalink=STRING,
        comment_author=STRING,
        submission_author=STRING,
        delay_seconds=LONG,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._seen = Location(spark, f"{path}/seen")
        self._replies = AppendTable(spark, f"{path}/replies", self.REPLY)

    def follow(
        self, pages: forum.Pages, moderator: Moderator, run: Run
    ) -> StreamingQuery:
        """Start a query that appends each comment-submission pair once, as soon as both arrive."""

        def process_batch(batch: DataFrame, batch_key: str) -> None:
            candidates = moderator.judge(batch).filter(
                forum.is_submission() | F.col(VERDICT_FIELD)
            )
            incoming_df = checkpoint_dataframe(
                candidates.select(self.SEEN.names).distinct()
            )
            seen_df = self._seen_near(incoming_df)
            new_df = checkpoint_dataframe(
                join_null_safe(incoming_df, seen_df, self.SEEN.names, "anti")
            )
            # Every pair includes a new record, so no earlier batch wrote it. Write pairs before
            # marking records as seen, so a retry that skips seen records cannot lose any pairs.
            pairs = _join_comments_to_submissions(new_df, seen_df.union(new_df)).union(
                _join_comments_to_submissions(seen_df, new_df)
            )
            self._replies.append(pairs.distinct(), batch_key)
            self._remember(new_df, batch_key)

        records = forum.records(pages).select(
            "kind",
            forum.thread().alias("thread"),
            F.when(~forum.is_submission(), F.col("permalink")).alias("permalink"),
            "author",
            "created_utc",
            F.floor(F.col("created_utc") / times.DAY).alias("day"),
            F.col("body").alias("text"),
        )
        has_body = forum.is_submission() | F.isnotnull("text")
        return run.start(
            records.dropna(subset=["thread", "created_utc"]).filter(has_body),
            process_batch,
        )

    def read(self) -> DataFrame:
        """Return deduplicated replies; record pairs from different days can yield the same row."""
        return self._replies.read().distinct()

    def _seen_near(self, df: DataFrame) -> DataFrame:
        """Read seen records within a day of those in ``df``, without listing other partitions."""
        days = df.select(
            F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1))
        ).distinct()
        partition_dirs = (self._seen / f"day={day}" for (day,) in days.collect())
        paths = [
            partition_dir.path
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        reader = df.sparkSession.read.schema(self.SEEN).option(
            "basePath", self._seen.path
        )
        return reader.parquet(*paths).select(self.SEEN.names) if paths else df.limit(0)

    def _remember(self, df: DataFrame, batch_key: str) -> None:
        with self._seen.draft() as staging_dir:
            df.hint("rebalance", "day").write.partitionBy("day").parquet(
                staging_dir.path
            )
            for partition in staging_dir.children():
                (staging_dir / partition).move_to(
                    self._seen / partition / (BATCH_PREFIX + batch_key)
                )


def _join_comments_to_submissions(
    comment_source: DataFrame, submission_source: DataFrame
) -> DataFrame:
    submissions = submission_source.filter(forum.is_submission()).select(
        "thread",
        F.explode(F.sequence("day", F.col("day") + 1)).alias("day"),
        F.col("author").alias("submission_author"),
        F.col("created_utc").alias("opened_utc"),
    )
    comments = comment_source.filter(~forum.is_submission())
    pairs = Lookup(submissions, _SALT_BUCKETS_PER_THREAD).join(
        comments, ["thread", "day"], F.struct("*")
    )
    return pairs.select(
        "thread",
        F.col("permalink").alias("comment_permalink"),
        F.col("author").alias("comment_author"),
        "submission_author",
        F.expr("created_utc - opened_utc").alias("delay_seconds"),
    ).filter(F.col("delay_seconds").between(0, times.DAY))
