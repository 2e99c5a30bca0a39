"""Test report edge cases against hand-calculated results. All rows are synthetic."""

import math
from datetime import date

import pytest

from postsieve import schemas
from postsieve.operators import stored
from postsieve.reports import (
    evaluation,
    ingestion,
    latency,
    quality,
    topics,
    trends,
    verdicts,
    words,
)
from tests.builders import at, make_dataframe, naive_timestamp, record, stored_post
from tests.comparing import assert_same_rows, to_sorted_rows

FIRST_DAY = date(2024, 3, 9)
SCORED_SCHEMA = "type string, score double, actual boolean"


@pytest.fixture
def table(spark):
    return lambda *rows: make_dataframe(spark, schemas.STORED_POST, rows)


def test_fetches_exactly_one_minute_apart_have_no_coverage_gap(spark):
    fetches = [
        {"fetched_at": at(seconds=second)} for second in (0, 0, 60, 120.5, 90_000)
    ]
    gaps_df = ingestion.coverage_gaps(make_dataframe(spark, schemas.TWEET, fetches))
    expected = [(60, 60.5), (120.5, 89_940)]
    assert_same_rows(
        gaps_df,
        [
            (naive_timestamp(seconds=a), naive_timestamp(seconds=b), b - a)
            for a, b in expected
        ],
    )


def test_fetch_yield_counts_each_tweet_in_first_matching_category(spark):
    base_tweet = dict(
        fetch_id=1, fetched_at=at(seconds=60), lang="id", tweet_date=at(), url="u"
    )
    overrides = [
        {},
        {},
        {"lang": "ID", "is_retweet": True},
        {"is_retweet": True, "tweet_date": None},
    ]
    overrides += [{"tweet_date": at(microseconds=-1)}, {"fetch_id": 2}]
    yield_df = ingestion.fetch_yield(
        make_dataframe(
            spark, schemas.TWEET, [base_tweet | fields for fields in overrides]
        )
    )
    since = "2024-03-09T22:00:00Z"
    assert_same_rows(
        yield_df, [(1, 5, 1, 1, 1, 2, 1, since), (2, 1, 0, 0, 0, 1, 0, since)]
    )


def test_stalls_merge_adjacent_waits_and_ignore_one_minute_waits(table):
    wait_intervals = [
        (0, 61),
        (61, 7_300),
        (100, 200),
        (7_300.5, 7_400),
        (7_399, 7_459),
    ]
    rows = [
        stored_post(
            injected_to_raw_at=at(seconds=start),
            injected_to_preprocessed_at=at(seconds=end),
        )
        for start, end in wait_intervals
    ]
    expected = [
        ("preprocess", naive_timestamp(), naive_timestamp(seconds=7_300), 3, 7_239.0),
        (
            "preprocess",
            naive_timestamp(seconds=7_300.5),
            naive_timestamp(seconds=7_400),
            1,
            99.5,
        ),
    ]
    assert_same_rows(latency.stage_stalls(table(*rows)), expected)


def test_spikes_require_full_day_of_history_and_three_times_baseline(table):
    flagged_by_hour = {0: 34, 23: 6, 24: 5, 25: 4, 48: 5, 60: 36, 61: 5}
    rows = [
        stored_post(created_at=at(hours=hour))
        for hour, count in flagged_by_hour.items()
        for _ in range(count)
    ]
    expected = [(24, 5, 40 / 24), (48, 5, 9 / 24), (60, 36, 5 / 24)]
    spikes_df = trends.hate_spikes(stored.live(table(*rows)))
    assert_same_rows(
        spikes_df,
        [
            ("twitter", naive_timestamp(hours=hour), *metrics)
            for hour, *metrics in expected
        ],
    )


def test_rolling_rate_covers_seven_calendar_days(table):
    rows = [stored_post(days == 0, created_at=at(days=days)) for days in (0, 6, 7)]
    rows += [stored_post(created_at=at(), extras='{"attempt": null}'), stored_post()]
    rates_df = trends.daily_hate_rate(stored.live(table(*rows))).select(
        "day", "posts", "rate_7d"
    )
    expected = {9: 1.0, 15: 0.5, 16: 0.0}
    assert_same_rows(
        rates_df, [(date(2024, 3, day), 1, rate) for day, rate in expected.items()]
    )


def test_one_minute_rate_includes_records_exactly_thirty_minutes_old(spark):
    rows = [
        record(-1, b"x" * 1_000),
        record(0, b"x"),
        record(1_799, None),
        record(1_800, None),
    ]
    rates_df = topics.one_minute_rate(make_dataframe(spark, schemas.TOPIC_RECORD, rows))
    metrics_by_minute = {row[1]: row[2:] for row in to_sorted_rows(rates_df)}
    assert metrics_by_minute[naive_timestamp(minutes=29)][:2] == (3, 1_001)
    assert metrics_by_minute[naive_timestamp(minutes=29)][3] == pytest.approx(
        math.exp(-30) / 60, abs=0
    )
    assert metrics_by_minute[naive_timestamp(minutes=30)][3] == 0


def test_consumer_lag_counts_records_not_offsets(spark):
    rows = [
        record(4, b"x"),
        record(5, b"ab"),
        record(9, None),
        record(20, b"", partition_id=1),
    ]
    offsets_df = make_dataframe(
        spark, schemas.GROUP_OFFSET, [("g", "raw", 0, 5), ("g", "raw", 1, 21)]
    )
    lag_df = topics.consumer_lag(
        make_dataframe(spark, schemas.TOPIC_RECORD, rows), offsets_df
    )
    expected = [(0, 2, 2, naive_timestamp(seconds=5), 15.0), (1, 0, 0, None, 0.0)]
    assert_same_rows(lag_df, [("g", "raw", *row) for row in expected])


def test_auc_counts_ties_as_half_and_zero_score_predicts_negative(spark):
    rows = [("a", 1.0, True), ("a", 0.0, True), ("a", 4e-7, False), ("a", -1.0, False)]
    metrics_df = evaluation.evaluate(
        make_dataframe(spark, SCORED_SCHEMA, [*rows, (None, -1.0, False)])
    )
    expected = [
        ("a", 1, 1, 1, 1, 0.5, 0.5, 0.5, 3.5 / 4),
        (None, 0, 0, 0, 1, *[None] * 4),
    ]
    assert_same_rows(metrics_df, expected)


def test_threshold_levels_round_half_away_from_zero(spark):
    rows = [(None, 0.125, True), (None, 0.13, False), (None, -0.125, True)]
    expected = [(13, 2, 1, 0.5, 0.5, 1.0), (-13, 3, 2, 2 / 3, 1.0, 1.0)]
    assert_same_rows(
        evaluation.threshold_curve(make_dataframe(spark, SCORED_SCHEMA, rows)), expected
    )


def test_audit_counts_every_quality_violation_per_row(table):
    timestamps = dict.fromkeys(["created_at", *stored.STAGE_TIMESTAMP_COLUMNS], at())
    valid_post = stored_post(
        type="twitter-tweet", text="", preprocessed_text="", **timestamps
    )
    overrides = [{}, {}, {"text": None, "created_at": None}, {"type": "reddit-comment"}]
    overrides += [
        {"injected_to_raw_at": at(microseconds=1)},
        {"extras": '{"is_hate_speech": 1}'},
    ]
    audit_df = quality.audit(table(*(valid_post | fields for fields in overrides)))
    assert_same_rows(audit_df, [(FIRST_DAY, 6, 1, 1, 1, 1, 1, 1)])


def test_drift_reclassifies_raw_text(table, moderator):
    stored_predictions = zip(
        [True, True, True, False, False, False],
        ["Bodoh!", "baik", None, "jelek", "", ""],
    )
    rows = [
        stored_post(prediction, text=text, preprocessed_text="bodoh")
        for prediction, text in stored_predictions
    ]
    drift_df = verdicts.verdict_drift(
        table(*rows, stored_post(text="bodoh", extras="{}")), moderator
    )
    assert_same_rows(drift_df, [(FIRST_DAY, None, 1, 1, 1, 2, 0.6)])


def test_vocabulary_coverage_counts_occurrences_and_treats_empty_posts_as_uncovered(
    spark, moderator
):
    rows = [(at(), "bodoh baru baru x"), (at(), "asing"), (at(days=1), "")]
    cleaned_df = make_dataframe(
        spark, "produced_at timestamp, preprocessed_text string", rows
    )
    expected = [
        (FIRST_DAY, 2, 4, 3, 2, 1, 0.25),
        (date(2024, 3, 10), 1, 0, 0, 0, 1, None),
    ]
    assert_same_rows(
        words.vocabulary_coverage(cleaned_df, moderator.classifier), expected
    )
