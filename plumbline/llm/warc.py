"""WARC source and sink. Files are read in parallel, and each file is read sequentially."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    octet_length,
    sha1,
    struct,
    unhex,
)

from plumbline.llm import text, warc_format
from plumbline.llm.tables import drop_materialized, salted_join, materialize
from plumbline.sources import files

SUFFIX = ".warc.gz"
PAGE_ID = "page-id"
MAX_WHOLE_FILE_BYTES = 32 << 20

_BATCH_BYTES = 4 << 20
_RENAMING_THREADS = 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, payload binary, payload_bytes long, "
    "payload_digest string, error string"
)


def read_warc(
    spark: SparkSession,
    directory: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read all ``*.warc.gz`` files under ``directory``, one row per record.

    ``payload`` is the record block without its HTTP headers. ``payload_digest`` is computed from
    it, except for revisits, which use the declared digest. A corrupt record is kept with an
    ``error`` message and does not affect other records. An empty file or directory yields no rows.

    Spark loads files of up to ``max_whole_file_bytes`` into memory. Larger files are streamed
    through PyArrow filesystems, so task memory does not depend on archive size.
    """
    schema = text.arrow_schema(_RECORDS_SCHEMA)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for row in _parse_archive(archive["path"], archive["content"]):
                rows.append(row)
                buffered_bytes += 1024 + (row["payload_bytes"] or 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    text.configure_python_workers(spark)
    archives = spark.read.load(
        files.escape_glob(directory),
        "binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    )
    is_small = col("length") <= max_whole_file_bytes
    uri = col("_metadata.file_path").alias("path")
    small_files = archives.where(is_small).select(uri, "content")
    large_files = archives.where(~is_small).select(uri, lit(None).cast("binary"))
    return small_files.union(large_files).mapInArrow(parse_batches, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct holding the valid record that each revisit refers to.

    ``records`` should be materialized. The struct is null for non-revisit records, and when no
    valid record matches both the referenced ID and the payload digest.
    """
    join_keys = ["refers_to", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    valid_records = non_revisits.where("error IS NULL").select(
        col("record_id").alias("refers_to"),
        "payload_digest",
        struct("*").alias("original"),
    )
    originals = (
        valid_records.groupBy(join_keys)
        .agg(
            min_by("original", struct("original.file", "original.offset")).alias(
                "original"
            )
        )
        .join(revisits.groupBy(join_keys).count(), join_keys)
    )
    resolved = salted_join(
        revisits,
        originals,
        join_keys,
        weight="count",
        spread_by=struct("file", "offset"),
        how="left",
    )
    return non_revisits.unionByName(resolved.drop("count"), allowMissingColumns=True)


def write_warc(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` to a new ``directory``, one archive per partition.

    The payload is ``html`` in UTF-8, or empty for null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: rows with the largest ``page_id`` become responses and the rest become
    revisits, with null IDs sorting lowest. The ID is written to the `PAGE_ID` header, and a null ID
    or ``url`` omits that header. Spark commits the files, so task retries leave no partial output.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS text",
    ).withColumn("digest", unhex(sha1("text")))
    duplicates = materialize(
        hashed.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "url")).alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    joined = salted_join(
        hashed, duplicates, ["digest"], weight="n", spread_by="page_id", how="left"
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        payloads = batch["text"].cast(pa.binary()).to_pylist()
        metadata = batch.drop_columns("text").to_pylist()
        members = (
            _encode_page(*page, timestamp)
            for page in zip(metadata, payloads, strict=True)
        )
        return {"member": [_strip_trailing_zero(member) for member in members]}

    members = text.map_slices(joined, encode_batch, "member binary")
    members.selectExpr("string(member)").write.text(
        directory, compression="none", lineSep="\0"
    )
    drop_materialized(duplicates)

    def rename_part_file(name: str) -> None:
        files.rename(
            spark,
            f"{directory}/{name}",
            f"{directory}/{name.removesuffix('.txt')}{SUFFIX}",
        )

    part_files = [
        name for name in files.list_names(spark, directory) if name.startswith("part-")
    ]
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename_part_file, part_files))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer restores as the line separator.

    The writer copies bytes verbatim. A gzip member ends with the high byte of its size, which is
    zero below 16 MB. If it is nonzero, an empty member is appended and stripped of its zero instead.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _encode_page(page: dict, payload: bytes, timestamp: str) -> bytes:
    def make_record_id(row: dict) -> str:
        name = f"{row['page_id']} {row['url']} {page['digest'].hex()} {timestamp}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": warc_format.format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return warc_format.encode_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": timestamp,
    }
    return warc_format.encode_record(headers | revisit_headers, http_headers)


def _parse_archive(path: str, content: bytes | None) -> Iterator[dict]:
    if content is None:
        filesystem, file_path = FileSystem.from_uri(path)
        stream = filesystem.open_input_file(file_path)
    else:
        stream = io.BytesIO(content)
    with io.BufferedReader(stream, _BATCH_BYTES) as reader:
        for offset, headers, payload, error in warc_format.read_records(reader):
            digest = headers.get("warc-payload-digest")
            if payload is not None and headers.get("warc-type") != "revisit":
                digest = warc_format.payload_digest(payload)
            yield {
                "file": path,
                "offset": offset,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "refers_to": headers.get("warc-refers-to"),
                "url": headers.get("warc-target-uri"),
                "headers": headers,
                "payload": payload,
                "payload_bytes": None if payload is None else len(payload),
                "payload_digest": digest,
                "error": error,
            }
