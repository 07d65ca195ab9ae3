"""Encoding and parsing of WARC 1.1 records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """The parsed gzip member at ``offset``. Header names are lowercase; no ``error`` if valid."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _CorruptRecordError(Exception):
    pass


def payload_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``content``, prefixed with ``sha1:``."""
    return format_sha1_digest(hashlib.sha1(content).digest())


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting null headers and escaping header line breaks."""
    fields = {
        **headers,
        "WARC-Block-Digest": payload_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header = "\r\n".join(["WARC/1.1", *escaped]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read a seekable archive sequentially, holding one record in memory at a time.

    A member with a decompression or framing error yields a record without a payload, and reading
    resumes at the next member that starts a record. Empty members are skipped as padding.
    """
    offset, pending, in_sync = 0, b"", True
    while pending := pending or stream.read(_READ_BYTES):
        member = _GzipMemberReader(stream, pending)
        try:
            if (block := member.read_block()) is not None:
                yield _verified(offset, member.headers, block)
            pending, in_sync = member.inflater.unused_data, True
            offset = stream.tell() - len(pending)
        except (_CorruptRecordError, zlib.error) as error:
            # While resyncing, the gzip magic can match by chance; don't report that as corruption.
            if in_sync or member.headers:
                yield Record(offset, member.headers, None, str(error))
            offset, pending, in_sync = _seek_member(stream, offset + 1), b"", False


class _GzipMemberReader:
    """Decompresses one gzip member incrementally, only as far as the record framing requires."""

    def __init__(self, stream: BinaryIO, pending: bytes) -> None:
        self.stream, self.pending = stream, pending
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.content = bytearray()
        self.headers: dict[str, str] = {}

    def read_block(self) -> bytes | None:
        while (
            _BLANK_LINE not in self.content and len(self.content) <= _MAX_HEADER_BYTES
        ):
            if not self._inflate():
                break
        if not self.content:
            return None
        header_size = self.content.find(_BLANK_LINE)
        if header_size < 0 or not self.content.startswith(b"WARC/"):
            raise _CorruptRecordError("no WARC header")
        unfolded = re.sub(
            r"\r\n[ \t]+", " ", self.content[:header_size].decode(errors="replace")
        )
        for line in unfolded.split("\r\n")[1:]:
            name, _, value = line.partition(":")
            self.headers.setdefault(name.strip().lower(), value.strip(" \t"))
        if not re.fullmatch(
            "[0-9]{1,18}", length := self.headers.get("content-length", "")
        ):
            raise _CorruptRecordError("no valid Content-Length")

        start = header_size + len(_BLANK_LINE)
        end = start + int(length)
        while len(self.content) <= end + len(_BLANK_LINE):
            if not self._inflate():
                break
        if self.content[end:] != _BLANK_LINE:
            raise _CorruptRecordError(
                "the member does not end where Content-Length says"
            )
        return bytes(memoryview(self.content)[start:end])

    def _inflate(self) -> bool:
        """Decompress a bounded chunk into ``content``. Return False if the member has ended."""
        if self.inflater.eof:
            return False
        compressed = self.pending or self.stream.read(_READ_BYTES)
        chunk = self.inflater.decompress(compressed, _INFLATE_BYTES)
        if not (compressed or chunk):
            raise _CorruptRecordError("the archive ends within a member")
        self.content += chunk
        self.pending = self.inflater.unconsumed_tail
        return True


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after ``offset``, or to EOF if there is none."""
    stream.seek(offset)
    window = b""
    while (index := window.find(_GZIP_MAGIC)) < 0 and (
        chunk := stream.read(_READ_BYTES)
    ):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
    if index >= 0:
        stream.seek(stream.tell() - len(window) + index)
    return stream.tell()


def _verified(offset: int, headers: dict[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    error = _check_digest(headers, "block", block)
    # A revisit declares the digest of a payload stored in another record, so skip that check.
    if not error and headers.get("warc-type") != "revisit":
        error = _check_digest(headers, "payload", payload)
    return Record(offset, headers, payload, error)


def _check_digest(headers: dict[str, str], part: str, content: bytes) -> str | None:
    if (declared := headers.get(f"warc-{part}-digest")) is None:
        return None
    label, _, value = declared.partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _ALGORITHMS:
        return f"unknown {part} digest algorithm"
    digest = hashlib.new(algorithm, content).digest()
    encodings = (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())
    return None if value.upper().rstrip("=") in encodings else f"{part} digest mismatch"
