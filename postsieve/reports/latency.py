"""Pipeline latency and throughput reports based on the post table's stage timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions import times
from postsieve.functions.times import MICROS_PER_MILLI, MICROS_PER_SECOND
from postsieve.operators import stored
from postsieve.operators.percentiles import exact_percentiles
from postsieve.operators.running import preceding_maxima, running_sums
from postsieve.scratch import stashed

PERCENTILES_MS = {
    "p50_ms": 0.5,
    "p75_ms": 0.75,
    "p95_ms": 0.95,
    "p99_ms": 0.99,
    "p999_ms": 0.999,
}


def stage_latency(stored_posts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count, mean and exact percentiles of latencies per ``group_cols`` and hop.

    Percentiles take two passes, so the input is materialized first to parse ``extras`` only once.
    """
    timestamps_df = stashed(
        stored_posts_df.select(*group_cols, *stored.STAGE_TIMESTAMP_COLUMNS)
    )
    hops_df = stored.explode_hops(timestamps_df, stored.HOPS_AND_TOTAL)
    summary_df = exact_percentiles(
        hops_df, [*group_cols, "hop"], "micros", PERCENTILES_MS, MICROS_PER_MILLI
    )
    return summary_df.withColumnsRenamed({"count": "posts", "mean": "mean_ms"})


def latency_by_text_length(stored_posts_df: DataFrame) -> DataFrame:
    """Compute p50 and p95 latency per hop and ``length_class``, a power-of-two length bucket."""
    length = F.length("text")
    highest_bit = F.pow(2, F.length(F.bin(length)) - 1).cast("long")
    texts_df = stored_posts_df.filter(F.isnotnull("text"))
    hops_df = stored.explode_hops(
        texts_df.withColumn("length_class", F.least(length, highest_bit))
    )
    percentiles = {name: PERCENTILES_MS[name] for name in ("p50_ms", "p95_ms")}
    summary_df = exact_percentiles(
        hops_df, ["hop", "length_class"], "micros", percentiles, MICROS_PER_MILLI
    )
    return summary_df.withColumnRenamed("count", "posts").drop("mean")


def ingest_freshness(live_df: DataFrame, late_seconds: int = times.HOUR) -> DataFrame:
    """Summarize the delay between creation and ingestion of live posts per type and day."""
    delays_df = live_df.select(
        "type",
        times.day("injected_to_raw_at").alias("day"),
        times.micros_between("created_at", "injected_to_raw_at").alias("micros"),
    ).filter(F.isnotnull("micros"))
    summary_df = exact_percentiles(
        delays_df,
        ["type", "day"],
        "micros",
        {"p50_seconds": 0.5, "p95_seconds": 0.95},
        MICROS_PER_SECOND,
        late_posts=F.col("micros") > late_seconds * MICROS_PER_SECOND,
        future_posts=F.col("micros") < 0,
    )
    return summary_df.withColumnRenamed("count", "posts").drop("mean")


def run_throughput(stored_posts_df: DataFrame) -> DataFrame:
    """Compute sustained and peak write throughput and drain time per named load test run."""
    per_second_df = (
        stored.with_extras_metadata(stored_posts_df)
        .dropna(subset=["run", "injected_to_raw_at"])
        .groupBy("run", F.unix_seconds("injected_to_db_at"))
        .agg(
            F.count("*").alias("posts"),
            F.min("injected_to_raw_at").alias("first_in"),
            F.max("injected_to_raw_at").alias("last_in"),
            F.max("injected_to_db_at").alias("last_out"),
        )
    )
    duration = times.seconds_between(F.min("first_in"), F.max("last_out"))
    return per_second_df.groupBy("run").agg(
        F.sum("posts").alias("posts"),
        F.min("first_in").alias("started_at"),
        F.max("last_out").alias("finished_at"),
        F.when(duration > 0, F.sum("posts") / duration).alias("posts_per_second"),
        F.max("posts").alias("peak_per_second"),
        times.seconds_between(F.max("last_in"), F.max("last_out")).alias(
            "drain_seconds"
        ),
    )


def stage_backlog(stored_posts_df: DataFrame) -> DataFrame:
    """Count the posts that entered, exited and are still ``waiting`` per hop and minute."""
    hops_df = stored.explode_hops(stored_posts_df).filter(F.col("micros") >= 0)
    events_df = hops_df.select(
        "hop", F.posexplode(F.array("start", "end")).alias("is_exit", "at")
    )
    minute_start = times.period_start("at", times.MINUTE).alias("minute_start")
    per_minute_df = events_df.groupBy("hop", minute_start).agg(
        F.sum(1 - F.col("is_exit")).alias("entered"), F.sum("is_exit").alias("exited")
    )
    backlog_delta = {"waiting": F.col("entered") - F.col("exited")}
    return running_sums(
        per_minute_df,
        ["hop"],
        "minute_start",
        times.epoch_day("minute_start"),
        backlog_delta,
    )


def stage_stalls(
    stored_posts_df: DataFrame, threshold_seconds: int = times.MINUTE
) -> DataFrame:
    """Merge overlapping waits longer than ``threshold_seconds`` into stall incidents per hop.

    Waits that start in the same period of that length always overlap, so they are pre-aggregated.
    """
    is_stalled = F.col("micros") > threshold_seconds * MICROS_PER_SECOND
    stalled_hops_df = stored.explode_hops(stored_posts_df).filter(is_stalled)
    periods_df = stalled_hops_df.groupBy(
        "hop", times.epoch_period("start", threshold_seconds).alias("period")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.count("*").alias("posts"),
        F.max("micros").alias("longest"),
    )
    day = times.epoch_day("start")
    with_prior_end_df = preceding_maxima(
        periods_df, ["hop"], "period", day, {"held_until": "end"}
    )
    new_stall_flag = F.when(F.col("start") <= F.col("held_until"), 0).otherwise(1)
    with_stall_id_df = running_sums(
        with_prior_end_df, ["hop"], "period", day, {"stall": new_stall_flag}
    )
    stalls_df = with_stall_id_df.groupBy("hop", "stall").agg(
        F.min("start").alias("stall_start"),
        F.max("end").alias("stall_end"),
        F.sum("posts").alias("posts"),
        (F.max("longest") / MICROS_PER_SECOND).alias("longest_wait_seconds"),
    )
    return stalls_df.drop("stall")
