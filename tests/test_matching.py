"""Tests for join-based word lookups in batch and streaming mode, using a dict as the reference."""

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.frames import create_local_df
from postsieve.operators.matching import (
    build_block_lookup_requests,
    join_lookup_entries,
    with_matches,
)
from tests import builders
from tests.comparing import assert_same_rows

ROWS_PER_BLOCK = 50
WEIGHTS = {"hot": -1, "": 0, "é": 1} | {
    f"w{number}": number for number in range(0, 300, 2)
}
EDGE_CASE_WORD_LISTS = [
    None,
    [],
    [""],
    ["é", "unlisted", "é"],
    ["é", "unlisted", "é"],
    ["hot"] * 5_000,
]


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BLOCK
    )
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return isolated_session


@pytest.fixture
def entries(session) -> DataFrame:
    return create_local_df(session, WEIGHTS.items(), "word string, weight long")


@pytest.fixture(params=["batch", "stream"])
def run(request, session, tmp_path):
    """Return a helper that applies a transformation in batch or streaming mode."""

    def apply_transform(df: DataFrame, transform) -> DataFrame:
        if request.param == "batch":
            return transform(df)
        df.write.parquet(input_dir := str(tmp_path / "rows"))
        result_df = transform(session.readStream.schema(df.schema).parquet(input_dir))
        writer = result_df.writeStream.format("memory").queryName(
            query_name := f"t{uuid.uuid4().hex}"
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return session.table(query_name)

    return apply_transform


def make_skewed_word_lists(count: int) -> list[list[str]]:
    """Generate word lists in which one hot key accounts for a third of all words."""
    rng = random.Random(0)
    return [
        ["hot", f"w{rng.randrange(300)}", f"w{rng.randrange(300)}"]
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "lists",
    [make_skewed_word_lists(400) + EDGE_CASE_WORD_LISTS, [None, []]],
    ids=["many", "none"],
)
def test_with_matches_returns_entries_in_word_order(session, entries, run, lists):
    def add_matches(df: DataFrame) -> DataFrame:
        variant_df = df.withColumn(
            "key", F.parse_json(F.format_string('{"id":%d}', "id"))
        )
        matched_df = with_matches(variant_df, F.col("row"), entries, "found")
        return matched_df.select("id", "row", F.to_json("key").alias("key"), "found")

    result_df = run(
        create_local_df(session, enumerate(lists), "id long, row array<string>"),
        add_matches,
    )
    assert sorted(result_df.collect()) == [
        (
            row_id,
            words,
            f'{{"id":{row_id}}}',
            [(word, WEIGHTS.get(word)) for word in words or []],
        )
        for row_id, words in enumerate(lists)
    ]


def test_lookup_join_preserves_duplicate_rows(session, entries, run):
    words = [word for word_list in make_skewed_word_lists(200) for word in word_list]
    words_df = create_local_df(session, zip(words), "word string")
    result_df = run(words_df, lambda df: join_lookup_entries(df, entries, "word"))
    assert_same_rows(result_df, [(word, WEIGHTS.get(word)) for word in words])


def test_joined_and_broadcast_vocabularies_produce_same_features(session, run):
    broadcast_vocab, joined_vocab = (
        builders.classifier(session, max_broadcast=limit).vocabulary
        for limit in (100, 0)
    )
    terms = [row.term for row in broadcast_vocab.slot_names().collect()]
    texts = [None, "", "unlisted", *terms, *[" ".join(terms + terms[:2])] * 60]
    df = create_local_df(session, zip(texts), "preprocessed_text string")
    assert_same_rows(
        run(df, joined_vocab.explode_features), broadcast_vocab.explode_features(df)
    )


def test_hot_key_is_requested_once_per_block(session):
    df = create_local_df(
        session, zip(make_skewed_word_lists(8 * ROWS_PER_BLOCK)), "words array<string>"
    )
    requests = build_block_lookup_requests(df.coalesce(1), "words").collect()
    assert max(Counter(request.key for request in requests).values()) == 8
    assert sum(len(request.rows) for request in requests) == 8 * ROWS_PER_BLOCK
