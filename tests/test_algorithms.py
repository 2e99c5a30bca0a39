"""Test the distributed operators against in-memory reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsieve.operators import graphs, paging, running
from postsieve.operators.percentiles import exact_percentiles
from postsieve.plans import abuse_sql
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

EDGE_SCHEMA = "source string, target string"


def test_running_sums_and_maxima_carry_across_blocks(spark):
    rng = random.Random(1)
    values = {key: [rng.randint(-9, 99) for _ in range(60)] for key in ("a", None)}
    rows = [(key, i, value) for key in values for i, value in enumerate(values[key])]
    window_args = ["key"], "place", F.floor(F.col("place") / 7)
    input_df = make_dataframe(spark, "key string, place int, n long", rows)
    sums_df = running.running_sums(input_df, *window_args, {"sum": "n"})
    result_df = running.preceding_maxima(sums_df, *window_args, {"max": "n"})
    expected = [
        (key, i, n, sum(values[key][: i + 1]), max(values[key][:i], default=None))
        for key, i, n in rows
    ]
    assert_same_rows(result_df, expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {"hot": 900, "cold": 3, None: 40}
    expected = [
        (key, 0, -n, size - n) for key, size in sizes.items() for n in range(size)
    ]
    input_df = make_dataframe(
        session, "key string, time int, id int", [row[:3] for row in expected]
    )
    assert_same_rows(
        running.with_row_numbers(input_df, ["key"], ["time", "id"], "number"), expected
    )


def test_percentiles_are_exact_for_any_distribution(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "two": [-(10**12), 10**12],
        "hot": [7] * 1_000 + list(range(-300, 300)),
        "dense": [10**11 + rng.randrange(500) for _ in range(999)],
        None: [int(rng.lognormvariate(10, 3)) for _ in range(2_001)],
    }
    quantiles = {
        f"q{i}": quantile for i, quantile in enumerate([0.0, 0.25, 0.5, 0.999, 1.0])
    }
    input_df = make_dataframe(
        spark, "key string, n long", [(key, n) for key in groups for n in groups[key]]
    )
    expected = [
        (
            key,
            len(values),
            *map(float, [np.mean(values), *np.quantile(values, [*quantiles.values()])]),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(input_df, ["key"], "n", quantiles), expected)


def paginate_sequentially(
    kind: str, timestamps: list[int], cursor: int, page_size: int
) -> list[tuple]:
    pages = []
    while unread := sorted(ts for ts in timestamps if ts > cursor):
        last_ts = unread[:page_size][-1]
        pages.append(
            (kind, len(pages) + 1, cursor, last_ts, sum(ts <= last_ts for ts in unread))
        )
        cursor = last_ts
    return pages


@pytest.mark.parametrize(
    "size, block_seconds", [(1, 50), (7, 16), (90, 4), (5_000, 64)]
)
def test_page_log_matches_sequential_pagination(spark, size, block_seconds):
    rng = random.Random(size)
    offsets = list(accumulate(rng.choice([0, 0, 1, 1, 9]) for _ in range(400)))
    timestamps = {
        "comment": [11 + offset for offset in offsets] + [300] * 200,
        "submission": [12, 12, 999],
    }
    rows = [(kind, ts) for kind in timestamps for ts in timestamps[kind]]
    unread_df = make_dataframe(spark, "kind string, created_utc long", rows)
    expected = paginate_sequentially("comment", timestamps["comment"], 10, size)
    expected += paginate_sequentially("submission", timestamps["submission"], 0, size)
    assert_same_rows(
        paging.build_page_log(unread_df, {"comment": 10}, size, block_seconds), expected
    )


@pytest.mark.parametrize("hub_links", [100, 10_000])
def test_connected_components_handle_long_chains_and_hubs(spark, hub_links):
    chain = [f"c{i:03d}" for i in range(150)]
    random.Random(3).shuffle(chain)
    spokes = [f"s{i:03d}" for i in range(200)]
    edges = [*zip(chain, chain[1:]), *[("z", spoke) for spoke in spokes]]
    edges += [("x", "y"), ("y", "x"), ("x", "y"), ("alone", "alone"), ("x", None)]
    components = [chain, [*spokes, "z"], ["x", "y"]]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_same_rows(
        graphs.connected_components(
            make_dataframe(spark, EDGE_SCHEMA, edges), hub_links
        ),
        expected,
    )


def solve_page_rank(nodes: list[str], edges: set[tuple[str, str]]) -> dict[str, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, ~adjacency.any(axis=0)] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.mark.parametrize(
    "edges",
    [
        set(),
        {
            ("0", "1"),
            ("1", "0"),
            ("2", "0"),
            ("5", "3"),
            *(("3", str(n)) for n in range(4, 30)),
        },
    ],
    ids=["no edges", "a closed loop and a sharded hub"],
)
def test_page_rank_matches_linear_system_solution(spark, edges):
    nodes = [str(i) for i in range(32)]
    graph = make_dataframe(spark, "node string", zip(nodes)), make_dataframe(
        spark, EDGE_SCHEMA, edges
    )
    ranks_df = graphs.page_rank(*graph, edges_per_shard=4)
    assert dict(to_sorted_rows(ranks_df)) == pytest.approx(
        solve_page_rank(nodes, edges), rel=1e-7
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("plan", ["offender_influence"])
def test_influence_matches_page_rank_of_mention_graph(
    result_of, folders, plan, dataset
):
    flagged_counts, edges = defaultdict(int), set()
    tweets = run_sql(folders[dataset], abuse_sql.MENTIONS_BY_TWEET)
    for account, is_flagged, mentions in to_sorted_rows(tweets):
        flagged_counts[account] += is_flagged
        edges |= {(account, target) for target in mentions if target != account}
    nodes = list({*flagged_counts, *(target for _, target in edges)})
    result = to_sorted_rows(result_of(plan, dataset))
    assert sorted(row[:2] for row in result) == sorted(
        (node, flagged_counts[node]) for node in nodes
    )
    influence = {account: value for account, _, value in result}
    assert influence == pytest.approx(solve_page_rank(nodes, edges), rel=1e-7)
