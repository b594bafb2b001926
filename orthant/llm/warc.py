"""Write and index WARC archives (ISO 28500) with one gzip member per record.

A catalogue is an index table with one row per record: its ``file``, byte ``offset`` and ``length``,
``record_id`` and ``url``. It gives any task random access to any record.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orthant.llm import task_files
from orthant.llm.batches import chunk_text_batches
from orthant.llm.columns import column, text_or_empty
from orthant.sources.filesystem import escape_glob, qualify_path
from orthant.sources.tables import write_table

CATALOGUE_SCHEMA = "file string, offset long, length long, record_id string, url string"

_CATALOGUE_FIELDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
_SUFFIX = ".warc.gz"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_HEADER_BYTES = 1 << 16
# Non-alphanumeric characters that RFC 3986 allows in a URI, plus "%" to preserve existing escapes.
_URI_PUNCTUATION = "-._~:/?#[]@!$&'()*+,;=%"


def write_warc(
    pages_df: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write each page as a ``resource`` record to the new directory ``path``, without a shuffle.

    Returns the catalogue, which also includes ``page_id`` and is stored at ``path/catalogue``.
    Rows are not deduplicated. Null HTML produces an empty record, a null URL is written as
    ``about:blank``, other columns are ignored, and empty input produces no archive files.

    :param file_bytes: size in bytes at which a task rolls over to a new file.
    """
    output_dir = task_files.create_folder(pages_df.sparkSession, path)
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_chunk(
        sink: BinaryIO, file_name: str, chunk: pa.RecordBatch
    ) -> pa.RecordBatch:
        entries = []
        for url, html in zip(
            chunk["url"].to_pylist(), chunk["text"].cast("binary").to_pylist()
        ):
            offset = sink.tell()
            record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{file_name}#{offset}").urn
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            member = (
                compressor.compress(_serialize_record(record_id, url, warc_date, html))
                + compressor.flush()
            )
            sink.write(member)
            entries.append((file_name, offset, len(member), record_id, url))
        return _catalogue_batch(entries).append_column("page_id", chunk["page_id"])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_text_batches(batches, min(file_bytes, 1 << 22))
        for file_index, chunk in enumerate(chunks):
            file_name = task_files.attempt_file_name(file_index, _SUFFIX)
            with task_files.create(f"{output_dir}/{file_name}") as sink:
                while chunk is not None:
                    yield write_chunk(sink, file_name, chunk)
                    chunk = next(chunks, None) if sink.tell() < file_bytes else None

    records_df = pages_df.select(
        column(id_col).alias("page_id"),
        column(url_col).cast("string").alias("url"),
        text_or_empty(html_col).alias("text"),
    )
    schema = f"{CATALOGUE_SCHEMA}, page_id {records_df.schema['page_id'].dataType.simpleString()}"
    return write_table(
        records_df.mapInArrow(write_partition, schema), f"{output_dir}/catalogue"
    )


def catalogue_warc(spark: SparkSession, path: str) -> DataFrame:
    """Build a catalogue of the ``.warc.gz`` files found recursively under ``path``.

    Intended for externally produced archives, which must be well-formed. Each file is streamed by
    a single task.
    """
    root_dir = qualify_path(spark, path)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            relative_path = unquote(uri).removeprefix(f"{root_dir}/")
            with task_files.open_file(f"{root_dir}/{relative_path}") as source:
                entries = (
                    (relative_path, *entry) for entry in _scan_gzip_members(source)
                )
                while entry_batch := list(islice(entries, 10_000)):
                    yield _catalogue_batch(entry_batch)

    reader = spark.read.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    files_df = reader.load(escape_glob(root_dir), "binaryFile").selectExpr(
        "_metadata.file_path AS uri"
    )
    return files_df.mapInArrow(scan_files, CATALOGUE_SCHEMA)


def _serialize_record(
    record_id: str, url: str | None, warc_date: str, block: bytes
) -> bytes:
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', _URI_PUNCTUATION)}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _scan_gzip_members(
    source: BinaryIO,
) -> Iterator[tuple[int, int, str | None, str | None]]:
    """Yield the offset, length, record ID and URL of each gzip member."""
    offset, buffer = 0, source.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        header = b""
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the record at offset {offset} is cut short")
            header += decompressor.decompress(buffer)[: _HEADER_BYTES - len(header)]
            buffer = decompressor.unused_data or source.read(_READ_BYTES)
        lines = header.partition(b"\r\n\r\n")[0].decode(errors="replace").split("\r\n")
        fields = {
            k.lower(): v.strip(" <>")
            for k, _, v in (line.partition(":") for line in lines)
        }
        end = source.tell() - len(buffer)
        yield offset, end - offset, fields.get("warc-record-id"), fields.get(
            "warc-target-uri"
        )
        offset = end


def _catalogue_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(values) for values in zip(*entries)], schema=_CATALOGUE_FIELDS
    )
