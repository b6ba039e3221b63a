"""Read and write web pages as WARC 1.1 archives compressed with a Zstandard dictionary.

Each file starts with a skippable frame containing the dictionary, followed by one frame per record.
This allows random access by offset while still compressing the headers and markup that all pages
share.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.arrays import split_batches
from quayside.llm.shards import (
    create_shard,
    new_shard_name,
    open_shard,
    read_manifest,
    repartition_by_shard,
    write_manifest,
)
from quayside.operators.skew import lookup_join
from quayside.storage import ScratchSpace

# The dictionary frame magic number and revisit profile URI come from the format specifications.
DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_BYTES = 110 * 2**10
_SAMPLE_BYTES = 16 * 2**10
_BLANK_SAMPLES = 16
_BATCH_BYTES = 4 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
    max_file_bytes: int = 2**30,
    dictionary_records: int = 1000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with a UTF-8 payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records. Pages are shuffled only if there
    are too many duplicated payloads to broadcast their digests. The dictionary is trained on the
    prefixes of at most ``dictionary_records`` records. A task rolls over to a new file after writing
    ``max_file_bytes``.

    Null ``html`` becomes an empty payload, and long payloads are not truncated. A null or empty
    ``url`` becomes ``about:blank``; characters not allowed in a header are percent-encoded. Null ids
    sort lowest, and rows tied for the largest id are all responses. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        date=date,
        dictionary=_train_dictionary(pages, date, dictionary_records, level),
        level=level,
        max_bytes=max_file_bytes,
    )
    with ScratchSpace(pages.sparkSession, "revisits") as scratch:
        pages_with_originals = _with_originals(pages, min_revisit_bytes, scratch)
        write_manifest(
            pages_with_originals.mapInArrow(
                write_partition, "file string, records long, bytes long"
            ),
            folder,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`write_archives`, failing on a payload digest mismatch.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For revisit records,
    ``payload`` is null and ``refers_to`` is the id of the page that stores it.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_shard(f"{folder}/{name}") as file:
                yield from _to_record_batches(_read_records(file))

    files = repartition_by_shard(read_manifest(spark, folder))
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _with_originals(
    pages: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Add an ``original`` column with the id and URL of the page a row duplicates, or null."""
    # The archive identifies payloads by SHA-1, but collisions can be crafted, so join on SHA-256.
    hashed_pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed_pages.where(octet_length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"), count("*").alias("copies")
        )
        .where(col("copies") > 1)
        .select("content", "last.page_id", "last.url")
        .toDF("content", "last_id", "last_url")
    )
    original = F.struct(col("last_id").alias("page_id"), col("last_url").alias("url"))
    is_revisit = col("last_id").isNotNull() & ~col("page_id").eqNullSafe(col("last_id"))
    return lookup_join(
        hashed_pages, scratch.table(originals, "originals"), ["content"]
    ).select(*pages.columns, when(is_revisit, original).alias("original"))


def _train_dictionary(
    pages: DataFrame, date: str, max_records: int, level: int
) -> bytes:
    fraction = min(1.0, max_records / max(pages.count(), 1))
    truncated_pages = pages.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    sampled_pages = [
        page.asDict() for page in truncated_pages.sample(fraction, 0).take(max_records)
    ]
    # Pad with blank pages because the trainer needs several samples even for tiny inputs.
    blank_pages = [
        {"page_id": page_id, "url": None, "payload": b""}
        for page_id in range(_BLANK_SAMPLES)
    ]
    samples = [_serialize_record(page, date) for page in sampled_pages + blank_pages]
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=1000, d=8, level=level
    )
    return dictionary.as_bytes()


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = (
        compressor.compress(_serialize_record(page, date))
        for chunk in split_batches(batches, _BATCH_BYTES, "payload")
        for page in chunk.to_pylist()
    )
    for first_frame in frames:
        name = new_shard_name(".warc.zst")
        record_count = 0
        with create_shard(folder, name) as file:
            bytes_written = file.write(
                struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
            )
            bytes_written += file.write(dictionary)
            for frame in chain([first_frame], frames):
                bytes_written += file.write(frame)
                record_count += 1
                if bytes_written >= max_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "records": record_count, "bytes": bytes_written}]
        )


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([_serialize_header("WARC/1.1", fields), block, b"\r\n\r\n"])


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic id, so a revisit can reference an original written by any task."""
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_records(file: pa.NativeFile) -> Iterator[dict]:
    magic, dictionary_size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(dictionary_size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True), 2**20
    )
    while fields := _read_header(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
        http_headers = _read_header(block)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and _payload_digest(payload) != digest:
            raise ValueError(
                f"record {fields['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "page_id": _parse_optional_int(fields.get("Page-ID")),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "payload": payload,
        }


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and parse header fields up to a blank line. Return ``{}`` at EOF."""
    stream.readline()
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["url"]) + record["payload_bytes"]
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
