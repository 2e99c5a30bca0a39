"""Test that heavy-hitter filtering is exact regardless of the number of shuffles."""

from collections import Counter

import numpy as np
import pytest

from postsieve.llm.arrays import splitmix64
from postsieve.llm.sieve import find_heavy_hitters, pass_count, records
from postsieve.operators.frames import create_local_df
from postsieve.scratch import stashed


@pytest.mark.parametrize("bits_per_shuffle", [12, 2])
def test_keeps_records_whose_total_key_weight_meets_threshold(spark, bits_per_shuffle):
    rng = np.random.default_rng(1)
    values = np.where(rng.random(30_000) < 1 / 3, 0, rng.integers(0, 9_000, 30_000))
    keys = splitmix64(values.astype(np.uint64)).view(np.int64).tolist()
    rows = list(zip(keys, range(len(keys)), rng.integers(1, 4, len(keys)).tolist()))
    weight_by_key = Counter()
    for key, _, weight in rows:
        weight_by_key[key] += weight

    def to_records(batches):
        return (
            records(*(column.to_numpy() for column in batch.columns))
            for batch in batches
        )

    materialized = stashed(
        create_local_df(spark, rows, "key long, pointer long, weight long").repartition(
            5
        )
    )
    actual = find_heavy_hitters(
        materialized, to_records, 7, len(rows), bits_per_shuffle
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        row for row in rows if weight_by_key[row[0]] >= 7
    )


def test_pass_count_grows_with_each_additional_shuffle():
    assert [pass_count(count, 3) for count in (0, 10**9, 10**10, 10**14)] == [
        3,
        3,
        6,
        9,
    ]
