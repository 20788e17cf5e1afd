"""Write web pages to WARC files and split WARC files into records, tolerating corruption.

Tasks stream files through PyArrow file systems, so a file does not have to fit in memory.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from churnmill.llm.tables import store
from churnmill.sources.files import ensure_folder, qualified_path

ARCHIVE_BYTES = 1 << 30
GZIP_MAGIC, WARC_MAGIC = b"\x1f\x8b\x08", b"WARC/1."
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
# Each read from remote storage costs a request, so files are fetched in blocks and parsed in smaller chunks.
BLOCK_BYTES, CHUNK_BYTES = 4 << 20, 8 << 10
MAX_HEADER_BYTES = 1 << 20
VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
HEADER_FIELD = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)


class Extent(NamedTuple):
    """A byte range and its SHA-256 digest. Covers a valid record, or corrupt bytes if `record_id` is None."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None = None
    url: str | None = None


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row's `html` as an individually compressed record to ``.warc.gz`` files of about `archive_bytes`.

    Returns the index: `page_id`, `url`, `record_id`, `archive`, `offset` and `length`. A null `html` is written as
    empty, and a null `url` as ``about:blank``. Duplicate rows are written as separate records.

    Each task writes its own partition, without a shuffle. Files stay hidden until complete, and a retried task
    overwrites the files from its previous attempt. Use a new folder for each call.
    """
    folder = ensure_folder(
        pages.sparkSession, qualified_path(pages.sparkSession, folder)
    )
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    location_schema = pa.schema(
        {
            "record_id": pa.string(),
            "archive": pa.string(),
            "offset": pa.int64(),
            "length": pa.int64(),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _RollingWriter(
            folder, f"pages-{TaskContext.get().partitionId():06d}", archive_bytes
        )
        for batch in batches:
            bodies = batch["html"].cast(pa.binary()).fill_null(b"")
            locations = [
                writer.append(url, body.as_py(), date)
                for url, body in zip(batch["url"].to_pylist(), bodies)
            ]
            location_batch = pa.RecordBatch.from_pylist(locations, location_schema)
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *location_batch.columns],
                ["page_id", "url", *location_schema.names],
            )
        writer.finish()

    schema = "page_id bigint, url string, record_id string, archive string, offset bigint, length bigint"
    return store(
        pages.selectExpr(
            "CAST(page_id AS bigint) AS page_id", "url", "html"
        ).mapInArrow(write_partition, schema)
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def read_extents(
    source: pa.NativeFile, compressed: bool, start: int = 0, end: int | None = None
) -> Iterator[Extent]:
    """Split a file into contiguous extents, resuming at the next valid record after corrupt data.

    A record is valid if it is complete and its gzip checksum and block digest, when present, match.

    The split from `start` up to `end` yields the records that begin in it and any corrupt bytes that follow them.
    Splits can therefore be read independently and together yield the same extents as the whole file.
    """
    file, offset = _BufferedFile(source), start
    size = file.size
    end = size if end is None else min(end, size)
    corrupt_start = None if start else 0
    while offset < (end if corrupt_start is None else size):
        record = _read_record(file, offset, compressed)
        if record is None:
            offset = _find_magic(
                file, GZIP_MAGIC if compressed else WARC_MAGIC, offset + 1
            )
            continue
        if corrupt_start is not None and corrupt_start < offset:
            yield _build_extent(file, corrupt_start, offset)
        if offset >= end:
            return
        yield record
        corrupt_start = offset = offset + record.length
    if corrupt_start is not None and corrupt_start < size:
        yield _build_extent(file, corrupt_start, size)


class _RollingWriter:
    def __init__(self, folder: str, prefix: str, archive_bytes: int) -> None:
        self._files, self._folder = resolve_filesystem(folder)
        self._prefix = prefix
        self._archive_bytes = archive_bytes
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream: pa.NativeFile | None = None
        self._finished = self._offset = 0

    @property
    def _name(self) -> str:
        return f"{self._prefix}-{self._finished:04d}.warc.gz"

    def append(self, url: str | None, body: bytes, date: str) -> dict:
        """Write one record and return its ID and location."""
        if self._stream is None:
            self._stream = self._files.open_output_stream(
                self._draft, compression=None, buffer_size=1 << 20
            )
        target_uri = re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
        )
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL,
            f"{target_uri} {date} {digest} {self._name} {self._offset}",
        ).urn
        header = (
            f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target_uri}\r\nWARC-Block-Digest: sha1:{digest}\r\n"
            f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}"
        )
        length = self._stream.write(
            zlib.compress(
                header.encode() + BLANK_LINE + body + BLANK_LINE, 1, GZIP_WINDOW
            )
        )
        location = {
            "record_id": record_id,
            "archive": self._name,
            "offset": self._offset,
            "length": length,
        }
        self._offset += length
        if self._offset >= self._archive_bytes:
            self.finish()
        return location

    def finish(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._files.move(self._draft, f"{self._folder}/{self._name}")
            self._stream, self._finished, self._offset = None, self._finished + 1, 0


class _BufferedFile:
    def __init__(self, source: pa.NativeFile) -> None:
        self.size = source.size()
        self._source = source
        self._start = 0
        self._block = b""

    def read_at(self, length: int, offset: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < self._start or end > self._start + len(self._block):
            self._start, self._block = offset, self._source.read_at(
                min(BLOCK_BYTES, self.size - offset), offset
            )
        return self._block[offset - self._start : end - self._start]


def _read_chunks(file: _BufferedFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, CHUNK_BYTES):
        yield file.read_at(min(CHUNK_BYTES, end - offset), offset)


def _build_extent(file: _BufferedFile, start: int, end: int) -> Extent:
    digest = hashlib.sha256()
    for chunk in _read_chunks(file, start, end):
        digest.update(chunk)
    return Extent(start, end - start, digest.digest())


def _find_magic(file: _BufferedFile, magic: bytes, start: int) -> int:
    """Return the offset of the next occurrence of `magic`, or the file size if there is none."""
    for offset in range(start, file.size, CHUNK_BYTES):
        if (
            index := file.read_at(CHUNK_BYTES + len(magic) - 1, offset).find(magic)
        ) >= 0:
            return offset + index
    return file.size


def _read_record(file: _BufferedFile, offset: int, compressed: bool) -> Extent | None:
    decompressor, end = zlib.decompressobj(GZIP_WINDOW), offset

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal end
        for chunk in _read_chunks(file, offset, file.size):
            yield decompressor.decompress(chunk)
            end += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return
        raise ValueError("The gzip member is cut short")

    chunks = (
        decompress_chunks() if compressed else _read_chunks(file, offset, file.size)
    )
    try:
        fields, length, trailing_bytes = _parse_record(chunks)
        if compressed and (trailing_bytes or any(chunks)):
            raise ValueError("The gzip member holds more than one record")
    except (ValueError, zlib.error):
        return None
    url = fields.get("warc-target-uri")
    extent = _build_extent(file, offset, end if compressed else offset + length)
    return extent._replace(
        record_id=fields["warc-record-id"].strip("<>"), url=url and url.strip("<>")
    )


def _parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], int, bytes]:
    """Parse the record at the start of `chunks` and return its header fields, length and any bytes read past it."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if BLANK_LINE in buffer or len(buffer) > MAX_HEADER_BYTES:
            break
    header, separator, rest = buffer.partition(BLANK_LINE)
    fields = {
        name.lower(): value
        for name, value in HEADER_FIELD.findall(header.decode(errors="replace"))
    }
    if not (separator and VERSION_LINE.match(header) and "warc-record-id" in fields):
        raise ValueError("No WARC header")
    content_length = int(fields.get("content-length", ""))
    trailing_bytes = _check_block(
        chain([rest], chunks), content_length, fields.get("warc-block-digest", "")
    )
    return fields, len(header) + content_length + 2 * len(BLANK_LINE), trailing_bytes


def _check_block(chunks: Iterable[bytes], size: int, declared_digest: str) -> bytes:
    """Validate a block's size, digest and terminating blank line, and return any bytes read past that line."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if is_supported else "sha1")
    remaining = max(size, 0)
    trailing_bytes = b""
    for chunk in chunks:
        digest.update(chunk[:remaining])
        trailing_bytes += chunk[remaining:]
        remaining -= min(remaining, len(chunk))
        if len(trailing_bytes) >= len(BLANK_LINE):
            break
    if size < 0 or not trailing_bytes.startswith(BLANK_LINE):
        raise ValueError("The record does not end where its length says")
    encoded_digests = (
        digest.hexdigest(),
        base64.b32encode(digest.digest()).decode().lower().rstrip("="),
    )
    if is_supported and expected.rstrip("=") not in encoded_digests:
        raise ValueError("The block does not match its digest")
    return trailing_bytes[len(BLANK_LINE) :]
