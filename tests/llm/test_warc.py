"""Test WARC round trips, compatibility with the standard gzip reader and corruption handling."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from plumbline.llm import jobs, warc
from plumbline.llm.tables import materialize
from plumbline.llm.warc_format import encode_record, read_records
from tests.llm.corpora import to_sorted_tuples, table

SCHEMA = "page_id long, url string, html string"
FIRST, LAST = (
    encode_record({"WARC-Type": "resource"}, block) for block in (b"first", b"last")
)
RANDOM_RESOURCE_RECORD = encode_record(
    {"WARC-Type": "resource"}, random.Random(5).randbytes(60_000)
)


def base32_sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@given(
    st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"))
)
def test_arbitrary_blocks_round_trip_with_correct_offsets(blocks):
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:index])) for index in range(len(members))
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (replace_in_gzip_member(FIRST, b"first", b"First"), "block digest mismatch"),
        (
            encode_record({"WARC-Payload-Digest": "sha256:00"}, b"x"),
            "payload digest mismatch",
        ),
        (
            encode_record({"WARC-Payload-Digest": "crc:00"}, b"x"),
            "unknown payload digest",
        ),
        (
            replace_in_gzip_member(FIRST, b"Length: 5", b"Length: 4"),
            "Content-Length says",
        ),
        (
            replace_in_gzip_member(FIRST, b"Length: 5", b"Length: 99999999999"),
            "Content-Length says",
        ),
        (
            replace_in_gzip_member(FIRST, b"Length: 5", b"Length: five"),
            "no valid Content-Length",
        ),
        (gzip.compress(b"not a record"), "no WARC header"),
        (
            RANDOM_RESOURCE_RECORD[:30_000]
            + b"\x1f\x8b\x08"
            + RANDOM_RESOURCE_RECORD[30_003:],
            "decompressing",
        ),
        (RANDOM_RESOURCE_RECORD[:40_000], "ends within a member"),
        (b"stray bytes", "decompressing"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_losing_adjacent_records(damaged, error):
    first, corrupt, last = read_records(io.BytesIO(FIRST + damaged + LAST))
    assert (first.payload, first.error, last.payload, last.error) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert error in corrupt.error and corrupt.offset == len(FIRST)


def test_reads_third_party_record_format():
    block = b"HTTP/1.0 200 OK\nServer: x\n\nbody"
    digest = hashlib.sha256(b"body").hexdigest()
    header = (
        "WARC/1.0\r\nwarc-type: response\r\n"
        "Content-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA-256:{digest}\r\ncontent-length:{len(block)}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.payload, record.error) == (b"body", None)


@pytest.mark.parametrize(
    "whole_file_bytes", [0, warc.MAX_WHOLE_FILE_BYTES], ids=["streamed", "whole"]
)
def test_pages_round_trip(spark, tmp_path, whole_file_bytes):
    pages = [
        (1, "http://a.example/é", "<p>é\0\r\n\r\n</p>"),
        (2, None, "x" * (17 << 20)),
    ]
    pages += [(3, "http://b.example/\r\nContent-Length: 0", "tiny"), (4, "", "tiny")]
    output_dir = tmp_path / "a crawl"
    warc.write_warc(table(spark, pages, SCHEMA), str(output_dir), min_revisit_bytes=5)
    records = warc.read_warc(spark, str(tmp_path), whole_file_bytes).collect()
    assert {(row.record_type, row.error) for row in records} == {("response", None)}
    assert sorted(
        (int(r.headers["page-id"]), r.url, r.payload.decode()) for r in records
    ) == [
        (page_id, url and url.replace("\r\n", "%0D%0A"), html)
        for page_id, url, html in pages
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_warc(table(spark, [], SCHEMA), str(output_dir))


def test_duplicates_become_revisit_records_referencing_largest_id(spark, tmp_path):
    pages = [
        (i, f"http://a.example/{i}", "é hot" if i % 3 == 0 else f"<p>{i}")
        for i in range(300)
    ]
    pages += [(300, None, None), (301, "u", ""), (301, "u", ""), (None, "v", "<p>1")]
    table(spark, pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_original = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len((html or "").encode()),
                base32_sha1(html),
                *type_and_original,
                None,
            )
        )
    assert to_sorted_tuples(
        jobs.archive_pages(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)


def test_retains_unresolved_revisits_and_corrupt_records(spark, tmp_path):
    revisit = encode_record({"WARC-Type": "revisit", "WARC-Refers-To": "<urn:x>"}, b"")
    (tmp_path / "a.warc.gz").write_bytes(revisit + b"junk")
    (tmp_path / "empty.warc.gz").touch()
    rows = warc.resolve_revisits(
        materialize(warc.read_warc(spark, str(tmp_path)))
    ).collect()
    assert {(row.record_type, row.original) for row in rows} == {
        ("revisit", None),
        (None, None),
    }


def test_handles_empty_table(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []
