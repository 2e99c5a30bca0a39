"""Tests for tables, topics, landing files and the shared directory. All rows are synthetic."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.operators import forum
from postsieve.scratch import get_shared_dir
from postsieve.sources import landing, topics
from postsieve.sources.files import Location
from postsieve.sources.tables import (
    AppendTable,
    KeyedTable,
    OverwriteTable,
    make_column_reducer,
)
from postsieve.sources.topics import FolderTopic, KafkaTopic
from tests.builders import (
    at,
    make_dataframe,
    land_parquet_file,
    messages,
    record,
    stored_post,
)
from tests.comparing import assert_same_rows, to_sorted_rows

COUNTS = schemas.struct(name=schemas.STRING, total=schemas.LONG)


@pytest.fixture
def counts(spark):
    return lambda *rows: make_dataframe(spark, COUNTS, rows)


def test_append_is_idempotent_per_batch_key(spark, tmp_path, counts):
    table = AppendTable(spark, str(tmp_path / "t"), COUNTS)
    assert to_sorted_rows(table.read()) == []
    for batch_key in ("one", "one", "two", None):
        table.append(counts(("a", 1)), batch_key)
    assert_same_rows(table.read(), [("a", 1)] * 3)


def test_empty_and_failed_batches_are_not_committed(spark, tmp_path, counts):
    table = AppendTable(spark, str(tmp_path), COUNTS)
    table.append(counts(), "empty")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(
            spark.range(4).select(F.expr("1 div (id - 3)").alias("total")), "retried"
        )
    assert table.location.children() == [] and to_sorted_rows(table.read()) == []
    table.append(counts(("a", 1)), "retried")
    assert_same_rows(table.read(), [("a", 1)])


def test_overwrite_exposes_only_new_rows_and_archives_old_version(
    spark, tmp_path, counts
):
    table = OverwriteTable(spark, path := str(tmp_path / "t"), COUNTS)
    table.replace(counts(("a", 1), ("b", 2)))
    table.replace(table.read().filter("total > 1"))
    for df in (
        table.read(),
        spark.read.parquet(path),
        AppendTable(spark, path, COUNTS).read(),
    ):
        assert_same_rows(df, [("b", 2)])
    (archived_path,) = tmp_path.glob("_t_history/_superseded/*/*/t")
    assert_same_rows(spark.read.parquet(str(archived_path)), [("a", 1), ("b", 2)])


def test_concurrent_partition_overwrites_preserve_other_partitions(
    spark, tmp_path, counts
):
    def overwrite_partitions(*rows: tuple) -> None:
        OverwriteTable(spark, str(tmp_path), COUNTS, partition_by="name").replace(
            counts(*rows)
        )

    overwrite_partitions(("a", 1), ("b", 2), ("b", 3))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(overwrite_partitions, [("b", 4), ("c", 5), ("d", 6)]))
    result_df = spark.read.parquet(str(tmp_path)).select(COUNTS.names)
    assert_same_rows(result_df, [("a", 1), ("b", 4), ("c", 5), ("d", 6)])


def test_commit_conflict_discards_slower_write(spark, tmp_path, counts):
    location = Location(spark, str(tmp_path))

    def write_with_competing_commit(path: str) -> None:
        counts(("slow", 1)).write.parquet(path)
        assert location.commit("name", counts(("fast", 1)).write.parquet)

    assert not location.commit("name", write_with_competing_commit)
    assert_same_rows(location.read(COUNTS), [("fast", 1)])


def test_small_merges_into_large_table_are_compacted(spark, tmp_path, counts):
    merge_args = ["name"], make_column_reducer(total=F.sum)
    table = KeyedTable(spark, str(tmp_path), COUNTS, *merge_args, max_batches=3)
    table.start_from(counts(*((str(i), 0) for i in range(20_000))))
    for _ in range(7):
        table.merge(counts(("1", 1)))
    assert (
        max(len(list(path.glob("batch=*"))) for path in tmp_path.glob("changes-*")) == 3
    )
    assert_same_rows(table.read().filter("total > 0"), [("1", 7)])


@pytest.mark.parametrize("partition_by", [None, "name"])
def test_merges_are_idempotent_across_snapshots(spark, tmp_path, counts, partition_by):
    def open_table() -> KeyedTable:
        merge_args = ["name"], make_column_reducer(total=F.sum)
        return KeyedTable(
            spark, str(tmp_path), COUNTS, *merge_args, partition_by, check_every=2
        )

    for batch_id in range(5):
        for _ in ("first try", "retry"):
            open_table().merge(
                counts(("a", 1), ("a", 1), (None, batch_id)), str(batch_id)
            )
    assert_same_rows(open_table().read(), [("a", 10), (None, 10)])
    assert open_table().superseded()


def test_keyed_table_is_initialized_only_once(spark, tmp_path, counts):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS, ["name"], make_column_reducer(total=F.sum)
    )
    table.start_from(counts(("kept", 1), ("updated", 1), ("updated", 1)))
    table.merge(counts(("updated", 5), ("inserted", 9)))
    table.start_from(counts(("kept", 100)))
    assert_same_rows(table.read(), [("kept", 1), ("updated", 7), ("inserted", 9)])


def test_keyed_table_rejects_plain_parquet_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="holds other data"):
        KeyedTable(
            spark,
            land_parquet_file(tmp_path, COUNTS, [("a", 1)]),
            COUNTS,
            ["name", "total"],
        )


def test_topics_can_share_directory_and_assign_offsets(spark, tmp_path, counts):
    first, second = (
        FolderTopic(spark, str(tmp_path / "t"), name) for name in ("first", "second")
    )
    for topic in (first, second, first):
        topic.publish(counts(("a", 1), (None, 2)).coalesce(1))
    assert (
        len(set(to_sorted_rows(first.read().select("partition_id", "msg_offset")))) == 4
    )
    keys = {"name", "total", "injected_to_second_at"}
    assert [set(message) for message in messages(second)] == [keys, keys]


def test_offsets_are_unique_and_monotonic_across_producers(spark, tmp_path, counts):
    def publish(_=None) -> FolderTopic:
        producer = FolderTopic(spark, str(tmp_path), "raw")
        producer.publish(counts(*[("a", 1)] * 25))
        return producer

    with ThreadPoolExecutor(4) as pool:
        topic, *_ = pool.map(publish, range(4))
    positions = to_sorted_rows(topic.read().select("msg_offset", "partition_id"))
    assert len(set(positions)) == len(positions) == 100
    for expired_dir in tmp_path.glob("batch=*"):
        shutil.rmtree(expired_dir)
    assert min(to_sorted_rows(publish().read().select("msg_offset"))) > max(positions)


def test_table_partitioned_by_topic_supports_batch_and_streaming_reads(
    spark, tmp_path, work
):
    df = make_dataframe(
        spark, schemas.TOPIC_RECORD, [record(0, b"a"), record(1, b"b", "result")]
    )
    df.write.partitionBy("topic").parquet(str(tmp_path / "split"))
    raw = FolderTopic(spark, str(tmp_path / "split"), "raw")
    sink_table = work.table("streamed", schemas.TOPIC_RECORD)
    work.run().start(raw.stream(), sink_table.append).awaitTermination()
    for source in (raw, sink_table):
        assert_same_rows(source.read(), df.filter("topic = 'raw'"))


def test_kafka_options_override_defaults(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "raw", options={"maxTriggerDelay": "9s"}
    )
    options = topic.reader_options(streaming=True)
    assert (options["subscribe"], options["startingOffsets"]) == ("raw", "latest")
    assert (options["minOffsetsPerTrigger"], options["maxTriggerDelay"]) == (
        "100",
        "9s",
    )
    assert topic.reader_options(streaming=False)["startingOffsets"] == "earliest"


def test_records_round_trip_through_kafka_connector_schema(spark):
    sent = {"topic": "raw", "key": "k", "value": b"\xff", "headers": {"copy_no": "1"}}
    outgoing_df = topics.to_kafka(make_dataframe(spark, schemas.TOPIC_RECORD, [sent]))
    assert (
        dict(outgoing_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    )
    broker_columns = {
        "partition": F.lit(3),
        "offset": F.lit(9).cast("long"),
        "timestamp": F.lit(at()),
        "key": F.col("key").cast("binary"),
        "headers": F.concat("headers", "headers"),
    }
    incoming_df = topics.from_kafka(outgoing_df.withColumns(broker_columns))
    assert incoming_df.schema.simpleString() == schemas.TOPIC_RECORD.simpleString()
    assert incoming_df.select(*sent).first().asDict() == sent


def test_corrupt_landing_records_are_quarantined(spark, tmp_path):
    corrupt_lines = [
        '{"page_id": 2, "status": 200, "data": [{"bo',
        "oops",
        '{"status": "fine"}',
        "[]",
    ]
    valid_line = '{"page_id": 1, "status": 200, "new": 1, "data": [null, {"body": "", "votes": 3}]}'
    (tmp_path / "pages.json").write_text("\n".join([*corrupt_lines, "", valid_line]))
    quarantine = AppendTable(spark, str(tmp_path / "aside"), landing.CORRUPT_RECORD)
    parsed_df = landing.scan_pages(
        spark, {forum.COMMENT: str(tmp_path / "pages.json")}, quarantine
    )
    assert_same_rows(
        parsed_df.select("page_id", "record_no", "body", "author"), [(1, 2, "", None)]
    )
    assert_same_rows(quarantine.read().select("line"), list(zip(corrupt_lines)))


def test_word_list_lines_are_numbered(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(b"a,b\r\n\nc,d\n")
    lines_df = landing.read_numbered_lines(spark, str(tmp_path / "list.txt"))
    assert_same_rows(lines_df, [(1, "a,b\r"), (2, ""), (3, "c,d")])


def test_cluster_requires_configured_shared_directory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
