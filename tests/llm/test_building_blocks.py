"""Tests for the array, span and shuffle helpers shared by the operators."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve.llm.arrays import Texts, merge_ranges, slice_by_size
from postsieve.llm.shuffles import salted_join, with_prefix_sums, with_group_row_index
from postsieve.llm.spans import replace_spans
from postsieve.llm.tasks import map_batches, with_computed_columns
from postsieve.operators.frames import create_local_df
from postsieve.session import ARROW_BATCH_BYTES
from tests.llm import plain

texts = st.lists(st.none() | st.text("abé😀 \n\x00 ", max_size=30), max_size=6)


@given(texts)
@settings(deadline=None)
def test_words_are_tokenized_encoded_and_hashed_consistently(rows):
    words = Texts.of(pa.array(["skipped", *rows], pa.string())[1:]).words()
    expected = [word.encode() for text in rows for word in plain.words(text)]
    word_ids, vocabulary = words.encode()
    assert words.counts.tolist() == [len(plain.words(text)) for text in rows]
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert (
        len({*zip(expected, words.hashes())})
        == len({*expected})
        == len({*words.hashes()})
    )


def test_merges_overlapping_and_adjacent_ranges():
    starts, ends = merge_ranges(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_oversized_element_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_computed_column_is_evaluated_once_when_filtered(spark):
    df = create_local_df(spark, [("ab",), (None,)], "text string").repartition(2)
    lengths_df = with_computed_columns(
        df, lambda batch: {"n": [len(x) for x in batch.to_pylist()]}, "n long"
    )
    assert lengths_df.filter("n > 0").collect() == [("ab", 2)]
    plan = lengths_df.filter("n > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("own_bound, megabytes", [(None, 4), ("1m", 1)])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_bound, megabytes):
    session = spark.newSession()
    if own_bound:
        session.conf.set(ARROW_BATCH_BYTES, own_bound)
    df = session.range(100, numPartitions=1).selectExpr(
        "repeat('x', 100000 + int(id)) AS text"
    )
    sizes_df = map_batches(
        df, lambda batches: ({"n": [batch.nbytes]} for batch in batches), "n long"
    )
    assert round(max(row.n for row in sizes_df.collect()) / 2**20) == megabytes


def test_overlapping_spans_share_one_placeholder(spark):
    schema = "text string, found array<struct<kind: string, start: int, end: int>>"
    spans = [("a", 1, 4), ("b", 2, 5), ("c", 6, 7)]
    df = spark.createDataFrame(
        [("é😀234\ufeff6", spans), ("same", []), (None, [])], schema
    )
    replaced_df = replace_spans(df, "found", "text", "<{kind}>")
    assert [row.text for row in replaced_df.collect()] == [
        "é<a>\ufeff<c>",
        "same",
        None,
    ]


def test_replaces_many_spans_in_long_text_in_linear_time(spark):
    spans = "transform(sequence(0, 299999), n -> named_struct('start', 3 * n, 'end', 3 * n + 2))"
    df = spark.range(1).selectExpr(
        "repeat('éé.', 300000 + int(id)) AS text", f"{spans} AS found"
    )
    assert (
        replace_spans(df, "found", "text").select("text").first().text == "." * 300_000
    )


@pytest.mark.parametrize("spread", ["id", "key"], ids=["different rows", "equal rows"])
def test_salted_join_distributes_hot_key_across_partitions(spark, spread):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(30_000, numPartitions=64)
    df = df.withColumn("key", F.expr("if(id % 2 = 0, -1, id)"))
    lookup_df = df.groupBy("key").agg(
        F.count("*").alias("uses"), F.min("id").alias("least")
    )
    joined_df = salted_join(df, lookup_df, {"key": F.col("key")}, spread=F.col(spread))
    assert (
        joined_df.filter("least = greatest(key, 0)").count()
        == joined_df.count()
        == 30_000
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("least")).collect()
    )
    assert max(count for _, count in partition_counts) < 7_500


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(500, numPartitions=5).withColumn("amount", F.col("id") % 7)
    sums_df = with_prefix_sums(df, [F.desc("id")], {"before": F.col("amount")}).orderBy(
        F.desc("id")
    )
    expected = accumulate((row_id % 7 for row_id in range(499, 0, -1)), initial=0)
    assert [row.before for row in sums_df.collect()] == list(expected)


def test_group_row_index_matches_row_number_for_small_and_large_groups(either_session):
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 100 END AS key"
    df = either_session.range(800, numPartitions=5).selectExpr(
        key_expr, "nullif(id % 9, 0) AS value"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value) - 1"
    )
    indexed_df = with_group_row_index(
        df.withColumn("place", F.lit("mine")), "key", ["value"], max_rows=20
    )
    assert Counter(indexed_df.collect()) == Counter(expected_df.collect())
