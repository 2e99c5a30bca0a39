"""Tests that sketch estimates stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.operators import stored
from postsieve.plans import abuse, abuse_sql, operations, operations_sql
from postsieve.reports import sketches
from postsieve.reports.latency import PERCENTILES_MS
from tests.builders import at, make_dataframe, stored_post
from tests.comparing import to_sorted_rows, run_sql


def assert_within_rank_error(
    estimates: list[float], sorted_values: list[float]
) -> None:
    count = len(sorted_values)
    for quantile, estimate in zip(PERCENTILES_MS.values(), estimates, strict=True):
        min_rank = max(1, math.floor((quantile - 0.0005) * count))
        max_rank = min(count, math.ceil((quantile + 0.0005) * count) + 1)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_daily_latency_percentiles_are_within_rank_error(spark, tables):
    exact = to_sorted_rows(run_sql(tables, operations_sql.SORTED_DAILY_LATENCIES))
    estimated = to_sorted_rows(operations.stage_latency_approx(spark, tables))
    for (day, hop, sorted_latencies), row in zip(exact, estimated, strict=True):
        assert row[:3] == (day, hop, len(sorted_latencies))
        assert_within_rank_error(row[3:], sorted_latencies)


def test_latency_sketches_stay_within_rank_error_after_compression(spark):
    count = 400_003
    start_time = F.timestamp_micros(-(F.col("id") * 7_919 % count))
    timestamps = dict.fromkeys(
        stored.STAGE_TIMESTAMP_COLUMNS, F.timestamp_micros(F.lit(0))
    ) | {stored.STAGE_TIMESTAMP_COLUMNS[0]: start_time}
    estimated_df = sketches.daily_latency(spark.range(count).withColumns(timestamps))
    (row,) = to_sorted_rows(estimated_df.filter("hop = 'total'"))
    assert_within_rank_error(row[3:], [micros / 1000 for micros in range(count)])


def test_distinct_author_estimates_are_within_tolerance(spark, tables):
    exact = to_sorted_rows(run_sql(tables, abuse_sql.EXACT_DISTINCT_AUTHORS))
    estimated = to_sorted_rows(abuse.distinct_authors_approx(spark, tables))
    for exact_row, estimated_row in zip(exact, estimated, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        for estimate, count in zip(estimated_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_author_active_on_multiple_days_is_counted_once(spark):
    names = ["", *map(str, range(19_999))]
    days = at(), at(days=1)
    rows = [
        stored_post(False, author=name, created_at=day)
        for name in names
        for day in days
    ]
    daily_df = sketches.author_sketches(
        stored.live(make_dataframe(spark, schemas.STORED_POST, rows))
    )
    overall = sketches.distinct_authors(daily_df, F.lit("all")).first()
    assert (overall.posts, overall.flagged_authors) == (40_000, 0)
    assert abs(overall.authors - 20_000) <= 1_000


def assert_frequent_words(reported: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    frequent_words = {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_words <= {row[0] for row in reported}
    for word, count, total_words in reported:
        assert total_words == total and exact_counts[word] >= 0.001 * total
        assert abs(count - exact_counts[word]) <= 0.001 * total


def test_reports_frequent_words_and_excludes_rare_words(spark, tables):
    exact = dict(to_sorted_rows(run_sql(tables, abuse_sql.EXACT_FLAGGED_WORD_USES)))
    assert_frequent_words(
        to_sorted_rows(abuse.frequent_flagged_words_approx(spark, tables)), exact
    )


def test_reports_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_sql = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 450 = 1 THEN 'warm' ELSE string(id) END"
    posts_df = spark.range(450_000).selectExpr(
        "true AS flagged", f"{word_sql} AS preprocessed_text"
    )
    exact = dict(posts_df.groupBy("preprocessed_text").count().collect())
    assert_frequent_words(
        to_sorted_rows(sketches.frequent_flagged_words(posts_df)), exact
    )
