"""Repeat-offender alerts and per-account sessionization over a stream of stored posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve import schemas
from postsieve.functions import times
from postsieve.operators import stored
from postsieve.operators.frames import cached, join_null_safe
from postsieve.operators.running import with_row_numbers
from postsieve.operators.stored import ACCOUNT_KEYS
from postsieve.schemas import LONG, STRING, TIMESTAMP
from postsieve.sources.tables import KeyedTable, make_column_reducer, day_range_filter
from postsieve.streaming.runs import Run

_ACCOUNT = schemas.struct(social_media=STRING, author=STRING)


def _filter_known_authors(stored_posts: DataFrame) -> DataFrame:
    valid_df = stored_posts.filter(
        F.isnotnull(stored.known_author()) & F.isnotnull("created_at")
    )
    return stored.live(valid_df)


def with_recent_strikes(strikes: DataFrame) -> DataFrame:
    """Add a rolling 24-hour strike count to rows unique on ``social_media, author, created_at``.

    Adds the count as ``strikes`` and the earliest strike in the window as ``first_strike_at``.
    Each strike produces two events: its occurrence and its expiry a day later. Its row number among
    events minus its row number among strikes gives the number of expired strikes. Both row numbers
    use range-partitioned sorts, so a skewed account is spread across many tasks.
    """
    numbered_strikes = with_row_numbers(
        strikes, ACCOUNT_KEYS, ["created_at"], "strike_no"
    )
    event_times = F.array(times.add_seconds("created_at", times.DAY), "created_at")
    events = numbered_strikes.select(
        "*", F.posexplode(event_times).alias("happens", "at")
    )
    numbered_events = with_row_numbers(
        events, ACCOUNT_KEYS, ["at", "happens"], "event_no"
    )
    window_ends = numbered_events.filter("happens = 1").withColumn(
        "expired", F.expr("event_no - strike_no")
    )
    window_starts = numbered_strikes.selectExpr(
        *ACCOUNT_KEYS, "strike_no - 1 AS expired", "created_at AS first"
    )
    return join_null_safe(
        window_ends, window_starts, [*ACCOUNT_KEYS, "expired"]
    ).selectExpr(
        *strikes.columns, "strike_no - expired AS strikes", "first AS first_strike_at"
    )


class OffenderAlerts:
    """Alerts on each flagged post whose account has at least ``threshold`` strikes in 24 hours."""

    STRIKE = schemas.struct(_ACCOUNT, created_at=TIMESTAMP, day=LONG)
    ALERT = schemas.struct(
        _ACCOUNT, created_at=TIMESTAMP, strikes=LONG, first_strike_at=TIMESTAMP
    )

    def __init__(self, spark: SparkSession, path: str, threshold: int = 3):
        # A late-arriving strike can only increase an alert's count and make its first strike earlier.
        keys = [*ACCOUNT_KEYS, "created_at"]
        reducer = make_column_reducer(strikes=F.max, first_strike_at=F.min)
        self._alerts = KeyedTable(spark, f"{path}/alerts", self.ALERT, keys, reducer)
        self._strikes = KeyedTable(
            spark, f"{path}/strikes", self.STRIKE, self.STRIKE.names, partition_by="day"
        )
        self._threshold = threshold

    def follow(self, stored_posts: DataFrame, run: Run) -> StreamingQuery:
        """Start a query that recomputes alerts only for the accounts and days each batch affects."""
        flagged_df = _filter_known_authors(stored_posts).filter("flagged")
        day = times.epoch_day("created_at").alias("day")
        return run.start(flagged_df.select(*ACCOUNT_KEYS, "created_at", day), self._add)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _add(self, strikes: DataFrame, batch_key: str) -> None:
        with cached(strikes):
            self._strikes.merge(strikes, batch_key)
            strike_history = self._strikes.read(
                day_range_filter(strikes, before=1, after=1)
            )
            affected_accounts = strikes.groupBy(*ACCOUNT_KEYS).agg(
                F.min("created_at").alias("news_from")
            )
            counts = with_recent_strikes(
                join_null_safe(strike_history, affected_accounts, ACCOUNT_KEYS)
            )
            is_alert = F.col("strikes") >= self._threshold
            self._alerts.merge(
                counts.filter(is_alert).filter("created_at >= news_from"), batch_key
            )


class PostingSessions:
    """Groups each account's posts into sessions with at most ``gap_seconds`` between posts.

    The stream stores totals per account in time buckets of that length. A bucket never spans two
    sessions, and buckets are merged on read, so a late post that bridges two sessions needs no
    special handling.
    """

    SLOT = schemas.struct(
        _ACCOUNT, slot=LONG, first=TIMESTAMP, last=TIMESTAMP, posts=LONG, flagged=LONG
    )

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = 30 * times.MINUTE
    ):
        reducer = make_column_reducer(
            first=F.min, last=F.max, posts=F.sum, flagged=F.sum
        )
        self._slots = KeyedTable(
            spark, path, self.SLOT, [*ACCOUNT_KEYS, "slot"], reducer
        )
        self._gap_seconds = gap_seconds

    def follow(self, stored_posts: DataFrame, run: Run) -> StreamingQuery:
        """Start a query that merges stored posts into the per-bucket totals."""
        bucketed_df = _filter_known_authors(stored_posts).select(
            *ACCOUNT_KEYS,
            times.epoch_period("created_at", self._gap_seconds).alias("slot"),
            F.col("created_at").alias("first"),
            F.col("created_at").alias("last"),
            F.lit(1).alias("posts"),
            F.col("flagged").cast("long"),
        )
        return run.start(bucketed_df, self._slots.merge)

    def read(self) -> DataFrame:
        """Return ``session_start, session_end, posts, flagged`` per session, including open ones."""
        account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("slot")
        gap = times.seconds_between(F.lag("last").over(account_window), "first")
        buckets = self._slots.read().withColumn("opens", gap > self._gap_seconds)
        sessionized_df = buckets.withColumn(
            "session", F.count_if("opens").over(account_window)
        )
        sessions = sessionized_df.groupBy(*ACCOUNT_KEYS, "session").agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("posts").alias("posts"),
            F.sum("flagged").alias("flagged"),
        )
        return sessions.drop("session")
