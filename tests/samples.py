"""Builders for test events, messages and tables, and a single-record reference Avro codec."""

from __future__ import annotations

import io
import json
import os
import struct
from collections import namedtuple
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.clock import epoch_millis
from quayside.plans.run import INPUT_SCHEMAS, input_path
from quayside.schemas import EVENT_SCHEMA, LANDED_SCHEMA, MESSAGE_SCHEMA
from quayside.sinks.tables import read_table
from quayside.sources.topics import FolderSource

MIDNIGHT_MS = epoch_millis("2025-03-10")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

Event = namedtuple(
    "Event", EVENT_SCHEMA.names, defaults=("u_ab12cd", "click", 12.5, MIDNIGHT_MS)
)
Message = namedtuple("Message", MESSAGE_SCHEMA.names)
Landed = namedtuple("Landed", LANDED_SCHEMA.names)
Folders = namedtuple("Folders", ["topic", "output", "rejects", "checkpoint"])


def millis_to_datetime(millis: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=millis)


def make_message(
    offset, value, key=None, topic="shop", partition=0, sent=MIDNIGHT_MS
) -> Message:
    return Message(key, value, topic, partition, offset, millis_to_datetime(sent), 0)


def make_consecutive_messages(
    values: Iterable[bytes | None], first: int = 0, **message_kwargs
) -> list[Message]:
    """Build messages with consecutive offsets in a single partition."""
    return [
        make_message(offset, value, **message_kwargs)
        for offset, value in enumerate(values, first)
    ]


def make_landed_row(
    offset, event=Event(), batch_id=0, sent=MIDNIGHT_MS, written=MIDNIGHT_MS
) -> Landed:
    return Landed(
        *event,
        "shop",
        0,
        offset,
        millis_to_datetime(sent),
        millis_to_datetime(written),
        batch_id,
    )


def make_landed_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Build a DataFrame of landed events, each with a distinct offset."""
    return make_df(
        spark,
        LANDED_SCHEMA,
        [make_landed_row(offset, event) for offset, event in enumerate(events)],
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_input_file(
    folder: str | Path, rows: Iterable[tuple], schema: StructType = MESSAGE_SCHEMA
) -> None:
    """Write rows to a new Parquet file with a later mtime than the folder's existing files."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_number = len(os.listdir(folder)) + 1
    file_path = Path(folder) / f"arrival-{file_number}.parquet"
    pq.write_table(_arrow_table(schema, rows), file_path)
    os.utime(file_path, (file_number, file_number))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Append rows to the named input tables under ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_input_file(input_path(str(data_dir), name), rows, INPUT_SCHEMAS[name])
    return str(data_dir)


def read_topic_stream(spark: SparkSession, folders: Folders, **settings) -> DataFrame:
    return FolderSource(folders.topic, **settings).read(spark, folders.checkpoint)


def stored(spark: SparkSession, path: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table and return the rows as sorted tuples."""
    df = read_table(spark, path).select(*columns)
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def as_json(event: Event) -> bytes:
    return json.dumps(
        event._asdict(), separators=(",", ":"), ensure_ascii=False
    ).encode()


def as_avro(event: Event) -> bytes:
    def encode_long(number: int) -> bytes:
        zigzag = -2 * number - 1 if number < 0 else 2 * number
        varint_bytes = []
        while zigzag > 127:
            zigzag, low_bits = divmod(zigzag, 128)
            varint_bytes.append(low_bits + 128)
        return bytes([*varint_bytes, zigzag])

    encoded_strings = b"".join(
        encode_long(len(raw)) + raw
        for raw in (event.user.encode(), event.event.encode())
    )
    return encoded_strings + struct.pack("<d", event.amount) + encode_long(event.ts)


def from_avro(value: bytes) -> tuple[Event, int] | None:
    """Return the first decoded event and the trailing byte count, or ``None`` if malformed."""
    stream = io.BytesIO(value)

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(value) - stream.tell():
            raise ValueError("bad length")
        return stream.read(count)

    def read_long() -> int:
        zigzag = 0
        for byte_index in range(10):
            (byte,) = read_bytes(1)
            zigzag = (zigzag + byte % 128 * 128**byte_index) % 2**64
            if byte < 128:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("integer too long")

    try:
        strings = [read_bytes(read_long()).decode() for _ in range(2)]
        return Event(*strings, *struct.unpack("<d", read_bytes(8)), read_long()), len(
            stream.read()
        )
    except ValueError:
        return None


def _arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
