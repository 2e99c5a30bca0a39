"""Test the prefix trie against a brute-force Python reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postsieve.llm.prefix_trie import build_prefix_trie
from postsieve.llm.queries import trie_report
from postsieve.operators.frames import create_local_df
from tests.llm.corpora import sort_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (900, None, None, None),
    (901, 0, "", ""),
    (902, 0, "user", "twice"),
    (902, 0, "user", "twice"),
    (903, 5, "user", "twice"),
    (903, 5, "user", "a tie"),
    (903, 5, "assistant", "z"),
    (904, 0, "assistant", "z"),
    (904, 1, "user", "a tie"),
    (905, 0, "us", "ertwice"),
    (None, 0, "user", "twice"),
    (None, 1, "user", "alone"),
    *((conv_id, 0, "user", "é😀" * 100_000) for conv_id in (-7, -8)),
]


def generate_chat_turns(num_conversations: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            3 * turn,
            rng.choice(["user", "user", "tool"]),
            rng.choice(["hi", "hi", "né"]),
        )
        for conv_id in range(num_conversations)
        for turn in range(rng.randint(1, 7))
    ]


def reference_trie(turns: list[tuple], empty_conv_ids: tuple = ()) -> list[tuple]:
    paths = dict.fromkeys(empty_conv_ids, ())
    ids_by_node = defaultdict(list)
    normalized = [
        (turn is not None, turn or 0, role or "", text or "", cid)
        for cid, turn, role, text in turns
    ]
    for *_, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        paths[conv_id] = (*paths.get(conv_id, ()), (role, text))
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_node[path[:depth]].append(conv_id)
    min_ids = {
        node: min(set(ids) - {None}, default=None) for node, ids in ids_by_node.items()
    }
    parents = [node[:-1] for node in ids_by_node if node]
    rows = []
    for node, ids in ids_by_node.items():
        subtree = [other for other in ids_by_node if other[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_node[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        ending_ids = ",".join(
            map(
                str,
                sorted(cid for cid in ids if cid is not None and paths[cid] == node),
            )
        )
        counts = (
            len(ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            saved_bytes,
        )
        position = (min_ids[node], len(node), min_ids[node[:-1]] if node else None)
        rows.append(
            (*position, *counts, hashlib.sha256(ending_ids.encode()).hexdigest())
        )
    return sort_rows(rows)


def report(spark, turns: list[tuple], *trie_args) -> list[tuple]:
    conflicting_columns = {
        name: F.lit("mine") for name in ("path", "depth", "is_tied", "odd.name")
    }
    turns_df = (
        create_local_df(spark, turns, TURN_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    return sort_rows(trie_report(build_prefix_trie(turns_df, *trie_args)).collect())


@pytest.mark.parametrize("fan_in", [2, 256])
def test_trie_matches_reference_including_edge_cases(either_session, fan_in):
    turns = generate_chat_turns(300, fan_in) + EDGE_CASE_TURNS
    ids = [(5,), (1_000,), (-9,), (-9,)]
    conv_ids_df = create_local_df(either_session, ids, "conv_id long")
    assert report(either_session, turns, conv_ids_df, fan_in) == reference_trie(
        turns, (1_000, -9)
    )


@pytest.mark.parametrize("leg_turns", [1, 3])
def test_segmenting_conversations_does_not_change_nodes(shuffling, leg_turns):
    turns = generate_chat_turns(300, leg_turns) + EDGE_CASE_TURNS
    conv_ids_df = create_local_df(shuffling, [(5,), (1_000,)], "conv_id long")
    assert report(shuffling, turns, conv_ids_df, 3, leg_turns) == reference_trie(
        turns, (1_000,)
    )


def test_handles_all_turns_skewed_into_two_conversations(spark):
    turns_df = spark.range(120_000).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 AS turn",
        "'user' AS role",
        "if(id = 102401, 'b', 'a') text",
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert nodes_df.count() == 1 + 51_200 + 2 * 8_800
    endpoints_df = nodes_df.filter("depth = 0 OR n_children != 1")
    counts_df = endpoints_df.select(
        "depth", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
    leaves = [(60_000, 1, 0, 1, 0)] * 2
    assert sorted(counts_df.collect()) == [
        (0, 2, 1, 2, 51_200),
        (51_200, 2, 2, 2, 1),
        *leaves,
    ]


@pytest.mark.parametrize("leg_turns", [2, 512])
def test_conversations_can_be_reconstructed_from_trie(spark, leg_turns):
    trie = build_prefix_trie(
        create_local_df(spark, generate_chat_turns(60), TURN_SCHEMA),
        leg_turns=leg_turns,
    )
    nodes = {row.node: row for row in trie.with_turns().collect()}
    turns = []
    for conv_id, node_id in trie.endings.collect():
        while (node := nodes[node_id]).depth:
            turns.append((conv_id, 3 * (node.depth - 1), node.role, node.text))
            node_id = node.parent
    assert sorted(turns) == generate_chat_turns(60) and len(nodes) < len(turns)


def test_duplicate_conversations_share_one_path(spark):
    turns_df = spark.range(600_000).selectExpr("id div 2 AS conv_id", "id % 2 AS turn")
    trie = build_prefix_trie(
        turns_df.withColumns({"role": F.lit("user"), "text": F.lit("abc")})
    )
    nodes = trie_report(trie).orderBy("depth").collect()
    assert [node[:7] for node in nodes] == [
        (0, 0, None, 300_000, 1, 1, 6 * 299_999),
        (0, 1, 0, 300_000, 1, 1, 6 * 299_999),
        (0, 2, 0, 300_000, 0, 1, 3 * 299_999),
    ]
    all_conv_ids = ",".join(map(str, range(300_000)))
    assert nodes[-1].ends_sha256 == hashlib.sha256(all_conv_ids.encode()).hexdigest()


def test_very_long_conversations_branch_where_they_differ(spark):
    turns = [
        (cid, turn, "user", "ab"[cid * turn == 9_000])
        for cid in (0, 1)
        for turn in range(10_000)
    ]
    nodes = report(spark, turns)
    assert len(nodes) == 1 + 9_000 + 2 * 1_000
    assert [node[1] for node in nodes if node[4] == 2] == [9_000]
    assert max(node[6] for node in nodes) == 9_000


def test_empty_input_returns_no_nodes(spark):
    assert report(spark, []) == []
