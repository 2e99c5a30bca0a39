"""Regression tests for the physical plans that keep hot paths efficient at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators import forum
from postsieve.operators.frames import MAX_LOOKUP_ROWS_KEY, Lookup
from postsieve.plans.catalog import PLANS
from postsieve.plans.dataset import Dataset
from tests.comparing import assert_same_rows, run_sql, get_plan_sql


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_moderation_runs_in_single_jvm_pass(spark, small_tables, explain):
    dataset = Dataset(spark, small_tables)
    plan = explain(
        dataset.moderator().to_table_rows(dataset.topic("raw").usable_posts())
    )
    assert not re.search("Exchange|Python|Join", plan)
    assert "EqualTo(topic,raw)" in plan


def test_filtering_on_prediction_does_not_recompute_cleaning(
    spark, small_tables, explain
):
    dataset = Dataset(spark, small_tables)
    scored_df = dataset.moderator().judge(dataset.topic("raw").usable_posts())
    filtered_df = scored_df.filter("is_hate_speech AND preprocessed_text != ''")
    for expensive_op in ("regexp_replace", "from_json", "UDF"):
        assert (
            explain(filtered_df).count(expensive_op)
            == explain(scored_df).count(expensive_op)
            > 0
        )


def test_cursor_update_prunes_text_columns(spark, small_tables, explain):
    pages = forum.select_cursor_fields(Dataset(spark, small_tables).pages())
    plan = explain(forum.unread(pages, {}))
    assert not re.search("ReadSchema.*(body|title|permalink)", plan)
    assert "LessThan(status,400)" in plan


@pytest.mark.parametrize(
    "name",
    ["daily_hate_rate", "stage_latency_approx", "run_throughput", "fetch_page_health"],
)
def test_reports_prune_unused_text_columns(spark, small_tables, explain, name):
    assert not re.search("ReadSchema.*text", explain(PLANS[name](spark, small_tables)))


@pytest.mark.parametrize("name", ["review_queue", "top_flagged_authors"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_tables, explain, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain(PLANS[name](spark, small_tables))
    )


@pytest.mark.parametrize(
    "name", ["flagged_term_odds", "threshold_curve", "consumer_lag"]
)
def test_reports_avoid_cartesian_and_nested_loop_joins(
    spark, small_tables, explain, name
):
    assert not re.search(
        "Cartesian|NestedLoop", explain(PLANS[name](spark, small_tables))
    )


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(MAX_LOOKUP_ROWS_KEY, 0)
    return session


def test_non_broadcast_lookup_spreads_skewed_key_across_partitions(without_broadcasts):
    skewed_df = without_broadcasts.range(9_000).withColumn("key", F.col("id") % 1)
    joined_df = Lookup.of(without_broadcasts.range(3).toDF("key")).join(
        skewed_df, ["key"], "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize("name", ["consumer_lag", "resume_stream", "stage_latency"])
def test_results_match_reference_sql_without_broadcasts(
    without_broadcasts, small_tables, name
):
    expected = run_sql(small_tables, get_plan_sql(name))
    assert_same_rows(PLANS[name](without_broadcasts, small_tables), expected)
