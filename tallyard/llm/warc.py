"""Write pages to WARC files (ISO 28500) and scan WARC files for records, tolerating corruption.

Tasks stream files through Arrow filesystems, so a folder can be on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard.llm.tasks import iter_rows
from tallyard.sources.files import SharedPath
from tallyard.sources.scratch import materialize

_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_CHUNK, _LONGEST_HEADER = 8 << 10, 64 << 10
_SPAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
    }
    | {"record_id": pa.string(), "url": pa.string()}
)


def write_warc(
    pages: DataFrame, folder: str, captured_at: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``page_id, url, html`` rows to WARC files in a new folder and return each ``file`` with its ``n_records``.

    Every row, including duplicates, becomes an individually compressed resource record dated ``captured_at``
    (e.g. ``2025-01-31T12:00:00Z``). Null HTML becomes an empty body and a null URL becomes ``about:blank``. Other
    columns are ignored. Files are renamed into place only when complete, and task retries write identical bytes.
    """
    output_path = SharedPath(pages.sparkSession, folder)
    if output_path.exists():
        raise FileExistsError(f"An archive needs a new folder, but {folder} exists")
    df = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), F.col("html").cast("binary")
    )
    write_partition = partial(
        _write_files,
        folder=output_path.qualified(),
        captured_at=captured_at,
        file_bytes=file_bytes,
    )
    sorted_df = df.sortWithinPartitions(*df.columns)
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, "file string, n_records bigint"),
        "warc-files",
    )
    (output_path / "_SUCCESS").create("")
    return files_df


def list_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``.warc`` and ``.warc.gz`` files, with the full ``path`` and the relative path as ``file``."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    prefix_length = len(SharedPath(spark, folder).qualified()) + 1
    return files_df.select(
        "path", F.substr("path", F.lit(prefix_length + 1)).alias("file")
    )


def scan_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Index an archive as spans that cover every byte: ``file, offset, length, sha256, record_id, url``.

    A span is either a record or, with a null ``record_id``, the unreadable bytes up to the next record. Checksums
    are computed over the stored bytes. Each file is streamed by a single task in chunks of a few kilobytes.
    """
    return list_warc(spark, folder).mapInArrow(
        _scan_files, from_arrow_schema(_SPAN_SCHEMA)
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path. Unlike URIs, Hadoop paths are not percent-encoded."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + rest.lstrip("/"))
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest.replace('%', '%25').replace(' ', '%20')}"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    task, file_counter = TaskContext.get(), count()
    records = (
        _encode_record(page, f"{task.partitionId()}/{i}", captured_at)
        for i, page in enumerate(iter_rows(batches))
    )
    for first_record in records:
        filename = f"part-{task.partitionId():06d}-{next(file_counter):05d}.warc.gz"
        temp_path = f"{root}/_{filename}.{task.taskAttemptId()}.draft"
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for n_records, record in enumerate(chain([first_record], records), 1):
                stream.write(record)
                if stream.tell() >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"file": [filename], "n_records": [n_records]})


def _encode_record(page: dict, row_key: str, captured_at: str) -> bytes:
    body = page["html"] or b""
    digest = hashlib.sha256(body).hexdigest()
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: f"%{ord(match[0]):02X}",
        page["url"] or "about:blank",
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {captured_at} {page['page_id']} {digest} {row_key}"
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + body + _BLANK_LINE)
        + compressor.flush()
    )


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_info in iter_rows(batches):
        fs, path = resolve_filesystem(file_info["path"])
        with fs.open_input_file(path) as raw:
            spans = _iter_spans(
                io.BufferedReader(raw, 1 << 20), raw.size(), file_info["file"]
            )
            while rows := list(islice(spans, 4096)):
                yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)


def _iter_spans(stream: BinaryIO, size: int, file: str) -> Iterator[dict]:
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if file.endswith(".gz")
        else (_read_uncompressed_record, _WARC_MAGIC)
    )

    def build_span(start: int, end: int) -> dict:
        digest = hashlib.sha256()
        stream.seek(start)
        for position in range(start, end, _CHUNK):
            digest.update(stream.read(min(_CHUNK, end - position)))
        return {
            "file": file,
            "offset": start,
            "length": end - start,
            "sha256": digest.hexdigest(),
        }

    last_span_end = offset = 0
    while offset < size:
        stream.seek(offset)
        length, fields = read_record(stream, size - offset)
        if "warc-record-id" not in fields:
            offset = _find_next_record(stream, magic, offset + 1, size)
            continue
        if last_span_end < offset:
            yield build_span(last_span_end, offset)
        metadata = {
            "record_id": fields["warc-record-id"],
            "url": fields.get("warc-target-uri"),
        }
        yield build_span(offset, offset + length) | metadata
        last_span_end = offset = offset + length
    if last_span_end < size:
        yield build_span(last_span_end, size)


def _read_gzip_record(stream: BinaryIO, remaining: int) -> tuple[int, dict]:
    """Read the gzip member at the current position and return its compressed length and WARC header fields.

    The fields are empty if the member is corrupt.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    length = 0
    while not decompressor.eof and (
        chunk := stream.read(min(_CHUNK, remaining - length))
    ):
        length += len(chunk)
        try:
            head += decompressor.decompress(chunk)[: _LONGEST_HEADER - len(head)]
        except zlib.error:
            break
    return length - len(decompressor.unused_data), (
        _parse_header_fields(head) if decompressor.eof else {}
    )


def _read_uncompressed_record(stream: BinaryIO, remaining: int) -> tuple[int, dict]:
    """Read the record at the current position and return its length and header fields.

    The fields are empty unless the record ends at the offset implied by its ``Content-Length``.
    """
    start, head = stream.tell(), b""
    while (
        _BLANK_LINE not in head
        and len(head) < _LONGEST_HEADER
        and (chunk := stream.read(_CHUNK))
    ):
        head += chunk
    fields = _parse_header_fields(head)
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return 0, {}
    length = (
        head.index(_BLANK_LINE) + int(fields["content-length"]) + 2 * len(_BLANK_LINE)
    )
    stream.seek(start + min(length, remaining) - len(_BLANK_LINE))
    return length, (
        fields
        if length <= remaining and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else {}
    )


def _parse_header_fields(head: bytes) -> dict[str, str]:
    header, terminator, _ = head.partition(_BLANK_LINE)
    if not terminator or not header.startswith(_WARC_MAGIC):
        return {}
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {field.lower(): value.strip() for field, _, value in lines}


def _find_next_record(stream: BinaryIO, magic: bytes, start: int, size: int) -> int:
    """Return the offset of the next candidate record, found by its magic bytes, or the file size if there is none."""
    for position in range(start, size, _CHUNK):
        stream.seek(position)
        if (index := stream.read(_CHUNK + len(magic)).find(magic)) >= 0:
            return position + index
    return size
