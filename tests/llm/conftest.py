"""Session fixtures that run lookups as broadcast joins or, as on a large corpus, shuffle joins."""

import os

import pytest

from postsieve.llm.shuffles import MAX_LOOKUP_BYTES_CONF


@pytest.fixture(scope="session")
def shuffling(spark):
    session = spark.newSession()
    session.conf.set(MAX_LOOKUP_BYTES_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["broadcast", "shuffled"])
def either_session(request, spark, shuffling):
    return spark if request.param == "broadcast" else shuffling


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
