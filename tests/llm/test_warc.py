"""Test WARC round trips, the on-disk layout and handling of deliberately corrupted records."""

import base64
import gzip
import hashlib
import http.client
import io
import os

import pytest
from pyspark.sql import functions as F

from postsieve.llm.warc import read_archives, write_archives
from postsieve.llm.warc_format import encode_record, read_records
from postsieve.operators.frames import create_local_df
from tests.llm import plain
from tests.llm.corpora import sort_rows, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED, SMALL = "é" * 50, "x" * 99
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"intact")


def records(*members: bytes) -> list:
    return list(read_records(io.BufferedReader(io.BytesIO(b"".join(members)))))


def test_pages_round_trip_and_duplicates_become_revisit_records(
    either_session, tmp_path
):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    long_html = generate_text(1, 300_000)
    original_id_by_page = {
        (7, SHARED): 3,
        (3, SHARED): None,
        (None, SHARED): 3,
        **{(page_id, SHARED): 3 for page_id in range(100, 220)},
        **{
            (page_id, html): None
            for page_id, html in enumerate([SMALL, SMALL, None], 10)
        },
        **{
            (page_id, html): None
            for page_id, html in enumerate(["", warc_like_html, long_html], 20)
        },
    }
    rows = [
        (page_id, "http://example.org/", html)
        for page_id, html in [*original_id_by_page, (3, SHARED)]
    ]
    pages_df = (
        create_local_df(either_session, rows, PAGE_SCHEMA)
        .withColumn("original", F.lit(1))
        .repartition(3)
    )
    output_dir = str(tmp_path / "a folder 100%")
    assert write_archives(pages_df, output_dir) == len(rows)

    def build_expected_row(page_id: int, html: str) -> tuple:
        original_id = original_id_by_page[page_id, html]
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", b"") if original_id else ("response", payload)
        )
        return (
            page_id,
            record_type,
            original_id,
            len(payload),
            plain.sha256(html or ""),
            stored_payload,
            None,
        )

    columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    actual = (
        read_archives(either_session, output_dir)
        .select(*columns, "payload", "error")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )


def test_each_record_is_a_gzip_member_with_standard_fields(spark, tmp_path):
    rows = [(1, "http://example.org/a b\r\nX: é", SHARED), (2, None, SHARED)]
    write_archives(create_local_df(spark, rows, PAGE_SCHEMA).coalesce(1), str(tmp_path))
    response, revisit = read_archives(spark, str(tmp_path)).orderBy("page_id").collect()
    [archive] = tmp_path.iterdir()
    assert gzip.decompress(archive.read_bytes()[revisit.offset :]).startswith(
        b"WARC/1.1\r\n"
    )
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert response.url == "http://example.org/a%20b%0D%0AX:%20%C3%A9"
    assert revisit.url == "about:blank"
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, rows, PAGE_SCHEMA), str(tmp_path))


def test_archives_match_reference_reader_and_deduplication(spark, tmp_path):
    htmls = [
        generate_text(page_id * 7 % 40, page_id * 7 % 40) for page_id in range(150)
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    write_archives(
        create_local_df(spark, pages, PAGE_SCHEMA).repartition(4), str(tmp_path)
    )
    reference_records = {}
    for archive in tmp_path.iterdir():
        stream = io.BytesIO(gzip.decompress(archive.read_bytes()))
        while stream.readline():
            fields = http.client.parse_headers(stream)
            _, _, payload = stream.read(int(fields["Content-Length"])).partition(
                b"\r\n\r\n"
            )
            assert stream.read(4) == b"\r\n\r\n"
            reference_records[int(fields["WARC-Target-URI"].rpartition("/")[2])] = (
                fields["WARC-Type"],
                payload,
            )
    rows = read_archives(spark, str(tmp_path)).orderBy("page_id").collect()
    for row, html in zip(rows, htmls, strict=True):
        is_duplicate = len(html) >= 100 and htmls.index(html) < row.page_id
        expected = ("revisit", b"") if is_duplicate else ("response", html.encode())
        assert (
            (row.record_type, row.payload) == reference_records[row.page_id] == expected
        )
        assert row.refers_to == (htmls.index(html) if is_duplicate else None)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).isEmpty()


def edited(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize(
    "damaged, error",
    [
        (edited(b"intact", b"forged"), "warc-block-digest does not match"),
        (edited(b"Length: 6", b"Length: 5"), "does not frame"),
        (edited(b"Length: 6", b"Length: 99999999999999999999"), "does not frame"),
        (edited(b"Length: 6", b"Length: six"), "no WARC header"),
        (
            encode_record({"WARC-Payload-Digest": f"sha1:{'A' * 32}"}, b"x"),
            "payload-digest does",
        ),
        (gzip.compress(b"something else"), "no WARC header"),
        (VALID_RECORD[:-6] + b"\0\0" + VALID_RECORD[-4:], "incorrect data check"),
        (b"\x1f\x8b\x08 not gzip" * 5_000, "decompressing"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    before, corrupt, after = records(VALID_RECORD, damaged, VALID_RECORD)
    assert error in corrupt.error
    assert (corrupt.offset, after.offset) == (
        len(VALID_RECORD),
        len(VALID_RECORD) + len(damaged),
    )
    assert before.payload == after.payload == b"intact"


def test_truncated_archive_keeps_complete_records():
    complete, truncated = records(VALID_RECORD, VALID_RECORD[:-10])
    assert (complete.error, truncated.error) == (
        None,
        "the archive ends inside a record",
    )


def test_records_of_varying_sizes_round_trip():
    blocks = [
        os.urandom(size)
        for size in (*range(870, 930), *range(16_200, 16_400), 2_000_000)
    ]
    assert [
        record.payload
        for record in records(*(encode_record({}, block) for block in blocks))
    ] == blocks


def test_reads_base32_digests_and_folded_headers_from_other_writers():
    digest = hashlib.sha1(b"body").digest()
    fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Note": "a\r\n b",
    }
    [record] = records(encode_record(fields, b"body"))
    assert (record.payload_digest, record.fields["note"]) == (digest.hex(), "a b")
