"""Tests for user-defined Python transforms as pipeline stages. All posts are synthetic."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from postsieve.operators import posts
from postsieve.operators.python_stages import FAILED_POST_SCHEMA, apply_transform
from postsieve.streaming import services
from tests.builders import make_dataframe, messages, record
from tests.comparing import assert_same_rows, to_sorted_rows


def test_transform_emits_zero_or_more_posts_and_its_errors_do_not_stop_stream(
    work, arrive
):
    def repeat_post(post: dict):
        for copy_index in range(post["times"]):
            yield post | {"share": 1 / (3 - copy_index)}

    raw_topic = arrive(
        *(record(n, {"text": "a", "times": n}) for n in (0, 1, 2, 4)), record(9, b"[")
    )
    failures_table = work.table("failures", FAILED_POST_SCHEMA)
    output_topic = work.topic("out")
    consumer = services.Consumer([raw_topic], failures_table.append, work.run())
    with pytest.raises(StreamingQueryException):
        failing_consumer = replace(consumer, on_error=lambda *_: 1 / 0)
        services.relay_code(
            failing_consumer, repeat_post, output_topic
        ).awaitTermination()
    arrive(record(10, {"text": "b"}))
    services.relay_code(consumer, repeat_post, output_topic).awaitTermination()

    lineage_df = output_topic.read().select(
        "headers.source_msg_offset", "headers.output_no"
    )
    assert_same_rows(lineage_df, [("1", "1"), ("2", "1"), ("2", "2")])
    assert all("injected_to_out_at" in message for message in messages(output_topic))
    assert_same_rows(
        failures_table.read().select("msg_offset", "value", "reason", "error"),
        [
            (
                4,
                b'{"text":"a","times":4}',
                "raised",
                "ZeroDivisionError: division by zero",
            ),
            (9, b"[", "bad_json", None),
            (10, b'{"text":"b"}', "raised", "KeyError: 'times'"),
        ],
    )


def test_unknown_fields_preserve_types_and_values(arrive):
    numeric_fields = f'"id":{2**63 - 1},"far":1e400,"fine":0.{"3" * 30},"long":{"7" * 5_000},"half":0.5'
    oversized_fields = f'"deep":{"[" * 900}{"]" * 900},"{"k" * 60_000}":null'
    payload = f'{{"text":"😡\\u0000","geo":{{"x":null,"y":[true,"1"]}},{numeric_fields},{oversized_fields}}}'

    def add_type_names(post: dict) -> list[dict]:
        return [
            post
            | {"types": [type(post[key]).__name__ for key in ("id", "half", "far")]}
        ]

    output_df = apply_transform(
        arrive(record(0, payload.encode())).usable_posts(), add_type_names
    ).posts()
    [(output_json,)] = to_sorted_rows(output_df.select(posts.as_json(output_df)))
    actual, original = (
        json.loads(text, parse_float=Decimal, parse_int=Decimal)
        for text in (output_json, payload)
    )
    assert actual == original | {"types": ["int", "float", "Decimal"]}


def test_outputs_that_are_not_json_objects_count_as_failures(spark):
    outputs = [
        None,
        ["text"],
        {"a": 1},
        [{"a": float("nan")}],
        [{"a": {1}}],
        [{1: 1, "1": 2}],
    ]
    input_df = make_dataframe(spark, "n long", zip(range(len(outputs))))
    result = apply_transform(input_df, lambda post: outputs[post["n"]])
    assert result.posts().isEmpty()
    assert result.failures().count() == len(outputs) - 1
