"""Test data builders. All posts, accounts and malformed payloads here are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.models.classifiers import LinearClassifier
from postsieve.models.moderator import Moderator
from postsieve.operators.cleaning import Cleaner
from postsieve.sources.topics import Topic

START = datetime(2024, 3, 9, 22, 0, tzinfo=UTC)

ABBREVIATIONS = ["jl,jalan", "yg,yang", "bgt,banget", "otw,di jalan", "ke2,kedua"]
STOP_WORDS = ["yang", "di", "dan"]
MODEL_TERMS = [
    ("<intercept>", 0.0, -0.5),
    ("bodoh", 3.0, 2.0),
    ("jelek", 2.0, 1.5),
    ("jalan", 1.5, -0.25),
    ("banget", 1.25, 0.125),
    ("baik", 2.5, -1.0),
    ("kosong", 0.0, 9.0),
]


def at(**offset: float) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(**offset)


def naive_timestamp(**offset: float) -> datetime:
    """Return ``at(**offset)`` as naive UTC, matching ``comparing.to_sorted_rows``."""
    return at(**offset).replace(tzinfo=None)


def table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(table(schema, rows), schema)


def land_parquet_file(
    folder: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> str:
    """Add one Parquet file to a folder atomically, since a stream may be reading from it."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(schema, rows), folder / "_landing")
    (folder / "_landing").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


def record(
    offset: int, payload: dict | bytes | None, topic: str = "raw", **overrides
) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    position = {"topic": topic, "partition_id": 0, "msg_offset": offset}
    return {**position, "produced_at": at(seconds=offset), "value": value, **overrides}


def stored_post(flagged: bool = True, **overrides) -> dict:
    defaults = {"social_media": "twitter", "author": "ani", "injected_to_db_at": START}
    return {**defaults, "extras": json.dumps({"is_hate_speech": flagged}), **overrides}


def page(page_id: int, *timestamps: int, status: int = 200, **overrides) -> dict:
    data = [
        {"subreddit": "indonesia", "created_utc": ts, **overrides} for ts in timestamps
    ]
    return {"page_id": page_id, "fetched_at": START, "status": status, "data": data}


def cleaner(
    spark: SparkSession, lines=ABBREVIATIONS, stop_words=STOP_WORDS, **options
) -> Cleaner:
    return Cleaner.load(
        make_dataframe(spark, schemas.ABBREVIATION_LINE, enumerate(lines, 1)),
        make_dataframe(spark, schemas.STOP_WORD, zip(stop_words)),
        **options,
    )


def classifier(spark: SparkSession, terms=MODEL_TERMS, **options) -> LinearClassifier:
    return LinearClassifier(make_dataframe(spark, schemas.MODEL_TERM, terms), **options)


def moderator(spark: SparkSession) -> Moderator:
    return Moderator(cleaner(spark), classifier(spark))


def messages(topic: Topic) -> list[dict]:
    """Return a topic's payloads, decoded with Python's JSON parser."""
    return [json.loads(value) for value in topic.read().toArrow()["value"].to_pylist()]
