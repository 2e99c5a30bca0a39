"""Write web pages to WARC archives and read them back, one archive per task.

Tasks stream the files through PyArrow, so archives can be any size and on any file system that both
Spark and PyArrow can access: a shared mount, HDFS or an object store.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.shuffles import lookup_join, null_last
from postsieve.llm.tasks import map_records, encode_utf8
from postsieve.llm.warc_format import encode_record, read_records
from postsieve.scratch import stashed
from postsieve.sources.files import Location

# Standard WARC profile URI for revisit records whose payload is stored in another record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "archive string, offset long, fields map<string, string>, payload binary, "
    "payload_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> int:
    """Write one record per ``page_id, url, html`` row to an empty directory and return the count.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response
    record, and the others become revisit records that reference it and omit the payload. Ties are
    broken by URL, and rows that still tie produce identical records. A null URL is written as
    ``about:blank``, and whitespace in URLs is escaped. Pages are never truncated, other columns are
    ignored, and an empty DataFrame produces no archive.

    Each archive is written to a temporary file and renamed on completion. A retried task uses the
    same final name, so losing an executor cannot leave a partial or duplicate archive.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.children():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    uri = target.uri()
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _file_system(uri)
        filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        tmp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for count, row in enumerate(chain([first_row], rows), 1):
                stream.write(_encode_page_record(row, timestamp))
        fs.move(tmp_path, f"{path}/{filename}")
        yield (count,)

    counts_df = map_records(
        _with_originals(pages, min_revisit_bytes), write_partition, "records long"
    )
    return counts_df.select(F.zeroifnull(F.sum("records"))).first()[0]


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files in a directory, returning one row per record.

    Each row has the record's ``archive``, byte ``offset`` and header ``fields``, plus the
    ``record_type``, ``url``, ``page_id`` and (for revisits) ``refers_to`` extracted from the header.
    ``payload`` is the body without HTTP headers. ``payload_bytes`` and the hex ``payload_digest``
    describe the full payload, even for revisits. Missing values are null.

    A record with corrupt compression, an invalid length or a digest mismatch yields a row with its
    location and an ``error``. Reading then resumes at the next record.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for archive in (row["file_path"] for row in rows):
            fs, path = _file_system(archive)
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
                for rec in read_records(stream):
                    yield archive, rec.offset, rec.fields, rec.payload, rec.payload_digest, rec.error

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    archives = reader.format("binaryFile").load(input_dir).select("_metadata.file_path")
    fields = F.col("fields")
    stored_bytes = F.when(fields["warc-type"] != "revisit", F.length("payload"))
    return map_records(archives, read_partition, _RECORD_SCHEMA).withColumns(
        {
            "record_type": fields["warc-type"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
            "refers_to": fields["refers-to-page-id"].try_cast("long"),
            "payload_bytes": F.coalesce(
                stored_bytes, fields["payload-length"].try_cast("long")
            ),
        }
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each revisit references, shuffling digests, not payloads."""
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    pages = pages.select(
        "page_id", url.alias("url"), encode_utf8("html").alias("payload")
    )
    page_key = F.struct(null_last("page_id"), "url", "page_id")
    digest = F.sha2("payload", 256)
    by_digest = pages.groupBy(digest.alias("digest"))
    counts_df = by_digest.agg(
        F.min(page_key).alias("original"), F.count("*").alias("uses")
    )
    joined_df = lookup_join(
        pages, stashed(counts_df.filter("uses > 1")), {"digest": digest}, page_key
    )
    is_revisit = (F.length("payload") >= min_revisit_bytes) & (
        page_key != F.col("original")
    )
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original")))


def _encode_page_record(page: dict, timestamp: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return encode_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _make_record_id(original, digest, timestamp),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
        "WARC-Refers-To-Date": timestamp,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return encode_record(fields, http_header)


def _make_record_id(page: dict, digest: str, timestamp: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {timestamp}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping ``s3a`` to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
