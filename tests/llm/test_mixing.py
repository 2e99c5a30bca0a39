"""Tests for source mixing: hand-computed targets, fair queue ordering and reproducibility."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postsieve.llm.mixing import mix_sources
from postsieve.operators.frames import create_local_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def corpus(spark, **counts: int):
    """Create the given number of ten-word documents per source; ``_`` denotes a null source."""
    sources = [None if name == "_" else name for name in Counter(counts).elements()]
    rows = [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"size": F.lit("mine"), "epoch": F.lit(-1)}
    )


def test_redistributes_shortfall_from_small_sources(either_session):
    # In code-point order, B, a, é and null get weights 5, 2, 1 and 5. Of the 1,000-word budget, B is capped
    # at 60. Redistributing its shortfall caps a at 210, and the remaining 730 words are split 1:5.
    docs = corpus(either_session, a=7, B=2, é=60, _=31)
    summary_df = mix_sources(docs, (5, 2, 1)).summary()
    totals_df = summary_df.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.max("copies")
    )
    targets = {"B": 60, "a": 210, "é": 730 / 6, None: 730 * 5 / 6}
    for source, target, sampled_words, copies in totals_df.collect():
        assert target == pytest.approx(targets[source])
        assert abs(sampled_words - target) < 10
        assert copies == {"B": 3, "a": 3, "é": 1, None: 2}[source]


def test_every_prefix_preserves_source_proportions(spark):
    mix = mix_sources(
        corpus(spark, a=30, b=30, c=30), {"a": 3, "b": 1}, budget_share=2 / 3
    )
    rows = mix.corpus().orderBy("mix_position").collect()
    source_counts = Counter()
    assert [row.mix_position for row in rows] == list(range(60))
    for row in rows:
        assert (row.text, row.size) == (generate_text(row.doc_id, 10), "mine")
        assert row.epoch == source_counts[row.source] // 30
        source_counts[row.source] += 1
        assert abs(source_counts["a"] - 3 * source_counts["b"]) <= 3
    assert source_counts == {"a": 45, "b": 15}
    assert "Python" not in mix.corpus()._jdf.queryExecution().executedPlan().toString()


def test_mix_matches_reference_fair_queue(spark):
    weights = {"a": 5, "b": 2, "c": 1}
    rows = [(n, generate_text(n, 1 + n * 7 % 23), "abcccb"[n % 6]) for n in range(90)]
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    mix = mix_sources(docs, weights, seed=4)
    targets = dict(mix.summary().select("source", "target").collect())
    shuffled = docs.orderBy(
        F.xxhash64("doc_id", F.xxhash64("text"), F.lit(4))
    ).collect()
    queues = {
        source: [row for row in shuffled if row.source == source] * 3
        for source in weights
    }
    word_counts = Counter()
    remaining_budget = sum(len(text.split()) for _, text, _ in rows)
    expected = []

    def get_finish_time(source: str) -> float:
        return (word_counts[source] + len(queues[source][0].text.split())) / weights[
            source
        ]

    while active_sources := [
        source
        for source in weights
        if queues[source] and word_counts[source] < targets[source]
    ]:
        head = queues[min(active_sources, key=get_finish_time)].pop(0)
        word_counts[head.source] += len(head.text.split())
        if (remaining_budget := remaining_budget - len(head.text.split())) >= 0:
            expected.append(head.doc_id)
    assert [
        row.doc_id for row in mix.corpus().orderBy("mix_position").collect()
    ] == expected
    sampled_words = {
        doc_id: expected.count(doc_id) * len(text.split()) for doc_id, text, _ in rows
    }
    assert dict(mix.summary().select("doc_id", "taken").collect()) == sampled_words


def test_breaks_finish_time_ties_by_source_order(spark):
    mixed_df = (
        mix_sources(corpus(spark, _=3, b=3, a=3), (1,)).corpus().orderBy("mix_position")
    )
    assert [row.source for row in mixed_df.collect()] == ["a", "b", None] * 3


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark, a=20, b=40)

    def collect_summary(df, seed):
        return sort_rows(mix_sources(df, (1,), seed=seed).summary().collect())

    assert (
        collect_summary(docs, 0)
        == collect_summary(docs.repartition(7), 0)
        != collect_summary(docs, 1)
    )


def test_summary_includes_every_edge_case_row(spark):
    rows = [
        (*row, None if row[0] == 905 else "s")
        for row in [*EDGE_CASE_ROWS, (1, generate_text(1, 30_000))]
    ]
    mix = mix_sources(create_local_df(spark, rows, DOCUMENT_SCHEMA), (5, 2, 1))
    summary = mix.summary().collect()
    sizes = [(doc_id, len(plain.words(text))) for doc_id, text, _ in rows]
    assert sort_rows((row.doc_id, row.size) for row in summary) == sort_rows(sizes)
    assert {row.copies for row in summary if row.size == 0} == {0}
    assert {row.copies for row in summary if row.source is None} == {3}
    assert mix.corpus().count() == sum(row.copies for row in summary)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(corpus(spark), (1,)).summary().isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus(spark), (1, -1))
