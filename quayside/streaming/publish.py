"""Jobs that encode events on the executors and publish them to a topic."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.operators.codecs import WireFormat
from quayside.operators.envelope import (
    is_tombstone,
    lineage_columns,
    message_key,
    get_rejected_messages,
)
from quayside.operators.history import deduplicate_messages
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, require_fields
from quayside.sinks.tables import create_table, land_batch
from quayside.sinks.topics import MessageSink
from quayside.sources.backlog import Backlog
from quayside.storage import ScratchSpace, cached
from quayside.streaming.batches import foreach_batch

logger = logging.getLogger(__name__)

INCOMPLETE = "incomplete"


@dataclass(frozen=True)
class PublishReport:
    """Counts of rows sent and rows skipped because of a null that the format cannot encode."""

    sent: int
    unencodable: int


def log_published(report: PublishReport) -> None:
    logger.log(logging.WARNING if report.unencodable else logging.INFO, "%s", report)


def publish(
    events: DataFrame,
    wire: WireFormat,
    sink: MessageSink,
    topic: str,
    *,
    key_by: str | None = None,
    schema: StructType = EVENT_SCHEMA,
    rejects: str | None = None,
) -> PublishReport:
    """Publish a DataFrame of events to ``topic``, optionally keyed by the column ``key_by``.

    Rows that cannot be encoded are counted, and written to a new table at ``rejects`` if given.
    """
    require_fields(events, schema)
    if rejects:
        create_table(events.filter(~wire.can_encode(schema)), rejects)
    report = _send(
        events, wire, schema, sink, [lit(topic).alias("topic"), message_key(key_by)]
    )
    log_published(report)
    return report


def publish_stream(
    events: DataFrame,
    wire: WireFormat,
    sink: MessageSink,
    topic: str,
    checkpoint: str,
    *,
    key_by: str | None = None,
    schema: StructType = EVENT_SCHEMA,
    report: Callable[[PublishReport], None] = log_published,
) -> DataStreamWriter:
    """Streaming version of :func:`publish`. ``report`` is called with each batch's counts."""
    require_fields(events, schema)
    envelope_cols = [lit(topic).alias("topic"), message_key(key_by)]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report(_send(batch, wire, schema, sink, envelope_cols, batch_id))

    return foreach_batch(events, write_batch, checkpoint, *sink.tables)


def forward(
    events: DataFrame,
    wire: WireFormat,
    sink: MessageSink,
    *,
    schema: StructType = EVENT_SCHEMA,
) -> PublishReport:
    """Publish events to their source topics without keys, passing their lineage as ``origin``."""
    require_fields(events, schema)
    return _send(
        events, wire, schema, sink, [col("topic"), message_key(None), _origin_struct()]
    )


def transcode(
    messages: DataFrame | Backlog,
    source: WireFormat,
    target: WireFormat,
    sink: MessageSink,
    rejects: str,
    checkpoint: str,
    *,
    schema: StructType = EVENT_SCHEMA,
) -> DataStreamWriter:
    """Mirror each topic as ``<topic>.<target format>``, preserving keys and tombstones.

    Messages that fail to decode, or lack a field that the target requires, go to ``rejects``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        topic = _renamed_topic(f".{target.name}")
        origin = struct(*lineage_columns()).alias("origin")
        with cached(batch):
            land_batch(get_rejected_messages(batch), batch_id, rejects)
            converted = batch.filter(col("error").isNull())
            sink.send(converted.select(topic, "key", "value", origin), batch_id)

    is_convertible = col("data").isNotNull() & target.can_encode(schema)
    is_rejected = ~is_convertible & ~is_tombstone()
    envelope_cols = ["key", *MESSAGE_ID_COLUMNS, "timestamp"]
    # Rejected rows keep the raw value instead of the encoded one, so only one of the two is cached.
    value = when(col("_converts"), col("value")).otherwise(col("_raw"))

    def convert(df: DataFrame) -> DataFrame:
        decoded = source.decode(df, schema).select("*", "data.*")
        validated = decoded.select(
            *envelope_cols,
            *schema.names,
            is_convertible.alias("_converts"),
            when(is_rejected, col("value")).alias("_raw"),
            when(is_rejected, coalesce("error", lit(INCOMPLETE))).alias("error"),
        )
        return target.encode(validated, schema).select(
            *envelope_cols, "error", value.alias("value")
        )

    return foreach_batch(
        messages.transform(convert), write_batch, checkpoint, rejects, *sink.tables
    )


def republish(
    landed: DataFrame,
    wire: WireFormat,
    sink: MessageSink,
    rejects: str,
    *,
    suffix: str = ".replay",
) -> PublishReport:
    """Replay landed history to ``<topic><suffix>``, deduplicated and keyed by user.

    Original timestamps and per-partition order are preserved. Messages are encoded in parallel and
    staged in the shared directory, so only the send step is ordered. Rows that cannot be encoded
    are written to a new table at ``rejects``.
    """
    history = deduplicate_messages(landed).select(
        *EVENT_SCHEMA.names, *MESSAGE_ID_COLUMNS, "kafka_ts"
    )
    is_encodable = wire.can_encode(EVENT_SCHEMA)
    with ScratchSpace(landed.sparkSession, "republish") as scratch:
        staged = scratch.table(wire.encode(history, EVENT_SCHEMA), "messages")
        create_table(staged.filter(~is_encodable).drop("value"), rejects)
        ordered = sink.in_offset_order(staged.filter(is_encodable))
        sink.send(
            ordered.select(
                _renamed_topic(suffix), message_key("user"), _origin_struct(), "value"
            )
        )
        report = PublishReport(
            *staged.agg(count_if(is_encodable), count_if(~is_encodable)).first()
        )
    log_published(report)
    return report


def _origin_struct() -> Column:
    return struct(*MESSAGE_ID_COLUMNS, "kafka_ts").alias("origin")


def _renamed_topic(suffix: str) -> Column:
    return concat("topic", lit(suffix)).alias("topic")


def _send(
    events: DataFrame,
    wire: WireFormat,
    schema: StructType,
    sink: MessageSink,
    envelope_cols: list[Column],
    batch_id: int | None = None,
) -> PublishReport:
    metrics = Observation()
    is_encodable = wire.can_encode(schema)
    observed = events.observe(
        metrics,
        count_if(is_encodable).alias("sent"),
        count_if(~is_encodable).alias("unencodable"),
    )
    sink.send(
        wire.encode(observed.filter(is_encodable), schema).select(
            *envelope_cols, "value"
        ),
        batch_id,
    )
    return PublishReport(**metrics.get)
