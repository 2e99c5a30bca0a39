"""Streaming aggregations by event time. Late rows always count toward their event-time window."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.functions import documents, times
from postsieve.models.moderator import Moderator
from postsieve.operators import posts, stored
from postsieve.operators.frames import top_per_group
from postsieve.schemas import INT, LONG, STRING, TIMESTAMP
from postsieve.scratch import checkpoint_dataframe
from postsieve.sources.tables import KeyedTable, make_column_reducer, day_range_filter
from postsieve.streaming.delivery import traffic
from postsieve.streaming.runs import Run
from postsieve.streaming.services import Consumer


class TopicThroughput:
    """Message, byte and failed read counts per topic and minute."""

    SCHEMA = schemas.struct(
        topic=STRING,
        minute_start=TIMESTAMP,
        messages=LONG,
        total_bytes=LONG,
        errors=LONG,
    )

    def __init__(self, spark: SparkSession, path: str):
        # The stream emits running totals, so the maximum for each minute is its latest value.
        max_reducer = make_column_reducer(
            messages=F.max, total_bytes=F.max, errors=F.max
        )
        self._minutes = KeyedTable(
            spark, path, self.SCHEMA, ["topic", "minute_start"], max_reducer
        )

    def follow(self, records: DataFrame, run: Run) -> StreamingQuery:
        """Start a query that updates the table from a stream of topic records."""
        counts = records.groupBy("topic", F.window("produced_at", "1 minute")).agg(
            *traffic("messages", "total_bytes", "errors")
        )
        updates = counts.withColumn("minute_start", F.col("window.start"))
        # State stays small: one row per topic and minute, regardless of record volume.
        return run.start_aggregate(updates, self._minutes.merge, state_partitions=4)

    def read(self) -> DataFrame:
        return self._minutes.read()


class HourlyHateRate:
    """Total and flagged post counts per platform and creation hour, excluding load-test copies."""

    SCHEMA = schemas.struct(
        social_media=STRING, hour_start=TIMESTAMP, posts=LONG, flagged=LONG
    )

    def __init__(self, spark: SparkSession, path: str):
        reducer = make_column_reducer(posts=F.sum, flagged=F.sum)
        self._hours = KeyedTable(
            spark, path, self.SCHEMA, ["social_media", "hour_start"], reducer
        )

    def follow(self, raw_consumer: Consumer, moderator: Moderator) -> StreamingQuery:
        """Start a query that classifies raw posts and adds them to the hourly totals."""

        def process_batch(batch: DataFrame, batch_key: str) -> None:
            run_tag = documents.member(
                documents.member("message", "extras"), posts.RUN_TAG
            )
            created_at = times.parse(posts.string_field(batch, "created_at"))
            live_df = batch.filter(F.isnull(run_tag)).select(
                posts.string_field(batch, "social_media").alias("social_media"),
                times.period_start(created_at, times.HOUR).alias("hour_start"),
                "message",
            )
            increments = {
                "posts": F.lit(1),
                "flagged": F.col(posts.VERDICT_FIELD).cast("long"),
            }
            classified_df = moderator.judge(
                live_df.filter(F.isnotnull("hour_start"))
            ).withColumns(increments)
            self._hours.merge(classified_df, batch_key)

        return raw_consumer.start(process_batch)

    def read(self) -> DataFrame:
        return self._hours.read().withColumn(
            "flagged_rate", F.try_divide("flagged", "posts")
        )


class TrendingHashtags:
    """Top hashtags in flagged posts, over one-hour windows that slide every 15 minutes."""

    COUNTS = schemas.struct(
        window_start=TIMESTAMP, hashtag=STRING, flagged_posts=LONG, day=LONG
    )
    RANKING = schemas.struct(
        window_start=TIMESTAMP, place=INT, hashtag=STRING, flagged_posts=LONG
    )

    def __init__(self, spark: SparkSession, path: str, top_n: int = 5):
        keys = ["day", "window_start", "hashtag"]
        reducer = make_column_reducer(flagged_posts=F.sum)
        self._counts = KeyedTable(
            spark, f"{path}/counts", self.COUNTS, keys, reducer, "day"
        )
        self._ranking = KeyedTable(
            spark,
            f"{path}/ranking",
            self.RANKING,
            ["window_start", "place"],
            self._best_holder,
        )
        self._places = top_n

    def follow(self, stored_posts: DataFrame, run: Run) -> StreamingQuery:
        """Start a query that counts hashtags and re-ranks only the windows each batch affects."""
        flagged_df = stored.live(stored_posts).filter("flagged")
        window_start = F.window("created_at", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        hashtags = stored.explode_hashtags(flagged_df).select(window_start, "hashtag")
        return run.start(
            hashtags.withColumn("day", times.epoch_day("window_start")), self._add
        )

    def read(self) -> DataFrame:
        return self._ranking.read()

    def _add(self, hashtags: DataFrame, batch_key: str) -> None:
        batch_counts = checkpoint_dataframe(
            hashtags.groupBy(hashtags.columns).agg(F.count("*").alias("flagged_posts"))
        )
        self._counts.merge(batch_counts, batch_key)
        totals = self._counts.read(day_range_filter(batch_counts))
        affected_totals = totals.join(
            batch_counts.select("window_start").distinct(), "window_start", "semi"
        )
        order_by = [F.desc("flagged_posts"), "hashtag"]
        top_hashtags = top_per_group(
            affected_totals, ["window_start"], order_by, self._places
        )
        self._ranking.merge(top_hashtags, batch_key)

    @staticmethod
    def _best_holder(grouped_by_rank: GroupedData) -> DataFrame:
        """Select the top entry for each rank. Counts never decrease, so it is also the latest."""
        sort_key = F.struct(-F.col("flagged_posts"), "hashtag")
        return grouped_by_rank.agg(
            F.min_by("hashtag", sort_key).alias("hashtag"),
            F.max("flagged_posts").alias("flagged_posts"),
        )
