"""Check that every plan with a SQL equivalent returns the same rows as its DuckDB reference query."""

import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest

from postsieve.operators.stored import STAGE_TIMESTAMP_COLUMNS
from postsieve.plans.catalog import PLANS
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql, get_plan_sql

PLANS_WITH_SQL = [name for name in PLANS if get_plan_sql(name)]

# These columns vary between runs, so the reference SQL omits them.
NONDETERMINISTIC_COLUMNS = {
    *STAGE_TIMESTAMP_COLUMNS,
    "message",
    "batches",
    "mean_ms",
    "p50_ms",
    "p95_ms",
    "p99_ms",
}
NONDETERMINISTIC_COLUMNS |= {"stamped_at", "confirmed_at", "reported_at"}

parametrize_datasets = pytest.mark.parametrize("dataset", ["sample", "awkward"])


@parametrize_datasets
@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(result_of, folders, plan, dataset):
    actual = result_of(plan, dataset)
    expected = run_sql(folders[dataset], get_plan_sql(plan))
    assert (
        set(actual.column_names) - set(expected.column_names)
        <= NONDETERMINISTIC_COLUMNS
    )
    assert_same_rows(actual.select(expected.column_names), expected)


@parametrize_datasets
@pytest.mark.parametrize(
    "plan, stamp",
    [
        ("ingest_all_sources", "injected_to_raw_at"),
        ("replay_posts", "injected_to_raw_at"),
        ("preprocess_posts", "injected_to_preprocessed_at"),
        ("classify_posts", "injected_to_result_at"),
    ],
)
def test_published_messages_have_current_utc_timestamp(result_of, plan, dataset, stamp):
    for timestamp_str in set(result_of(plan, dataset)[stamp].to_pylist()):
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}", timestamp_str)
        age = datetime.now(UTC) - datetime.fromisoformat(timestamp_str + "Z")
        assert timedelta(0) <= age < timedelta(hours=1)


@parametrize_datasets
@pytest.mark.parametrize(
    "plan, stamps",
    [
        ("moderate_stream", STAGE_TIMESTAMP_COLUMNS[1:]),
        ("moderate_sources", STAGE_TIMESTAMP_COLUMNS),
    ],
)
def test_stage_timestamps_are_non_decreasing(result_of, plan, dataset, stamps):
    for row in set(to_sorted_rows(result_of(plan, dataset).select(stamps))):
        assert list(row) == sorted(row)


@parametrize_datasets
def test_load_test_reports_consistent_latencies(result_of, dataset):
    latency_by_hop = {
        row["hop"]: row for row in result_of("replay_and_measure", dataset).to_pylist()
    }
    total = latency_by_hop.pop("total")
    assert total["mean_ms"] == pytest.approx(
        sum(row["mean_ms"] for row in latency_by_hop.values())
    )
    for row in latency_by_hop.values():
        assert 0 < row["p50_ms"] < row["p95_ms"] < row["p99_ms"]


@pytest.mark.parametrize(
    "other", [[(1, 0.5)], [(1, 0.5)] * 3, [(1, 0.5), (1, 0.6)], [(True, 0.5)] * 2]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [1, 1], "b": [0.5, 0.5]}), other)
