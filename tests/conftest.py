"""Fixtures for a shared local Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from postsieve import schemas
from postsieve.plans.catalog import PLANS
from postsieve.plans.dataset import Workspace
from postsieve.session import build_session
from postsieve.sources.files import MAX_BATCH_BYTES
from postsieve.sources.topics import FolderTopic
from tests import awkward_tables, builders

# Tests run many tiny jobs, which are too short to benefit from the optimising JIT compiler.
SHORT_LIVED_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{SHORT_LIVED_JVM} -Dderby.system.home={temp_dir}",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving and a half-hour offset exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def folders(small_tables, tables, tmp_path_factory) -> dict[str, str]:
    """Map each dataset that plans run on to its folder."""
    edge_case_dir = awkward_tables.write(tmp_path_factory.mktemp("awkward"))
    return {"small": small_tables, "sample": tables, "awkward": edge_case_dir}


@pytest.fixture(scope="session", autouse=True)
def result_of(request, spark, folders):
    """Yield a function that returns a plan's result on a dataset. Streams read one file per batch.

    Tiny jobs leave most cores idle, so results are precomputed in the background for all selected
    tests that are parametrized by ``plan`` and ``dataset``.
    """
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES, "1")
    pool = ThreadPoolExecutor(3)

    def run_plan(plan: str, dataset: str) -> pa.Table:
        return PLANS[plan](session, folders[dataset]).toArrow()

    submit_once = cache(lambda plan, dataset: pool.submit(run_plan, plan, dataset))
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if {"plan", "dataset"} <= parameters.keys():
            submit_once(parameters["plan"], parameters["dataset"])
    yield lambda plan, dataset: submit_once(plan, dataset).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends records to the raw topic and returns the topic."""

    def append_records(*rows: dict) -> FolderTopic:
        return FolderTopic(
            spark,
            builders.land_parquet_file(tmp_path / "in", schemas.TOPIC_RECORD, rows),
            "raw",
        )

    return append_records


@pytest.fixture(scope="session")
def moderator(spark):
    return builders.moderator(spark)
