"""Pipeline health and data quality metrics computed from the stored posts table."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import stored
from postsieve.plans.dataset import Dataset
from postsieve.reports import latency, quality, sketches


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-hop and end-to-end latency for each load test run."""
    return latency.stage_latency(
        stored.with_extras_metadata(_read_stored_posts(spark, data_dir, spread=True)),
        "run",
    )


def stage_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per hop in bounded memory."""
    return sketches.daily_latency(_read_stored_posts(spark, data_dir, spread=True))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sustained throughput, peak throughput and drain time for each load test run."""
    return latency.run_throughput(_read_stored_posts(spark, data_dir, spread=True))


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's backlog of posts by minute."""
    return latency.stage_backlog(_read_stored_posts(spark, data_dir))


def stage_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents in which a stage's latency exceeded one minute."""
    return latency.stage_stalls(_read_stored_posts(spark, data_dir))


def latency_by_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's latency by text length bucket."""
    return latency.latency_by_text_length(_read_stored_posts(spark, data_dir))


def ingest_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay and the number of late-arriving posts by post type."""
    return latency.ingest_freshness(Dataset(spark, data_dir).live_posts())


def audit_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, invalid timestamps, missing verdicts and duplicate inserts per day."""
    return quality.audit(_read_stored_posts(spark, data_dir, spread=True))


def extras_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the ``extras`` column to detect schema drift."""
    return quality.extras_key_profile(_read_stored_posts(spark, data_dir, spread=True))


def replay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load test run against the live rows it replayed."""
    return quality.replay_consistency(_read_stored_posts(spark, data_dir, spread=True))


def _read_stored_posts(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return Dataset(spark, data_dir).table("stored_posts", spread)
