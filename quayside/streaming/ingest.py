"""Jobs that ingest a message stream into Parquet. All are stateless and need no shuffle."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.functions.clock import timestamp_to_utc_date
from quayside.functions.events import RULE_NAMES, has_known_label, producer_rules
from quayside.operators.codecs import MALFORMED, NULL_VALUE, WireFormat, decode_mixed
from quayside.operators.envelope import (
    flatten_with_lineage,
    get_rejected_messages,
    require_field,
)
from quayside.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.ownership import claim_table, require_unclaimed
from quayside.sinks.tables import declare_landing_table, declare_table, land_batch
from quayside.sources.backlog import Backlog
from quayside.storage import cached
from quayside.streaming.batches import foreach_batch, land_stream, batch_template

logger = logging.getLogger(__name__)

OTHER_ROUTE = "other"


@dataclass(frozen=True)
class BatchReport:
    """Counts of messages read, ``records`` written and decode failures for one micro-batch."""

    batch_id: int
    messages: int
    records: int
    null_values: int
    malformed: int


def log_batch(report: BatchReport) -> None:
    logger.log(logging.WARNING if report.malformed else logging.INFO, "%s", report)


def ingest(
    messages: DataFrame | Backlog,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    schema: StructType = EVENT_SCHEMA,
    also: Sequence[str] = (),
    keep_undecoded: bool | None = None,
    idempotent: bool = True,
    report: Callable[[BatchReport], None] = log_batch,
) -> DataStreamWriter:
    """Ingest events with their lineage and the message columns in ``also``, partitioned by batch.

    By default, undecodable JSON messages are written with null fields and undecodable Avro messages
    are dropped; ``keep_undecoded`` overrides this. ``report`` is called with each batch's counts.
    With ``idempotent=False`` batches are appended: jobs with any checkpoint may then write to the
    table, but a replayed batch produces duplicates.
    """
    include_undecoded = (
        wire.keeps_undecoded if keep_undecoded is None else keep_undecoded
    )
    should_write = lit(include_undecoded) | col("data").isNotNull()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report(_land_and_count(batch, should_write, batch_id, output, also, idempotent))

    def decode(df: DataFrame) -> DataFrame:
        return wire.decode(df, schema).select(
            "data", "error", *MESSAGE_ID_COLUMNS, "timestamp", *also
        )

    if not idempotent:
        require_unclaimed(messages.sparkSession, output)
    decoded = messages.transform(decode)
    job = foreach_batch(
        decoded, write_batch, checkpoint, *([output] if idempotent else [])
    )
    declare_landing_table(flatten_with_lineage(batch_template(decoded), *also), output)
    return job


def ingest_with_quarantine(
    messages: DataFrame | Backlog,
    wire: WireFormat,
    output: str,
    rejects: str,
    checkpoint: str,
    *,
    schema: StructType = EVENT_SCHEMA,
    required: str = "user",
    report: Callable[[BatchReport], None] = log_batch,
) -> DataStreamWriter:
    """Ingest valid messages and quarantine the rest in ``rejects`` with raw bytes and a reason.

    A message is valid if it decodes without an error and its ``required`` field is not null.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            land_batch(get_rejected_messages(batch), batch_id, rejects)
            report(_land_and_count(batch, col("error").isNull(), batch_id, output))

    def decode(df: DataFrame) -> DataFrame:
        raw_if_rejected = {
            n: when(isnotnull("error"), col(n)) for n in ("key", "value")
        }
        return require_field(wire.decode(df, schema), required).withColumns(
            raw_if_rejected
        )

    return foreach_batch(
        messages.transform(decode), write_batch, checkpoint, output, rejects
    )


def ingest_mixed(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    schema: StructType = EVENT_SCHEMA,
) -> DataStreamWriter:
    """Ingest every message from topics that mix JSON and Avro, recording its ``format``."""
    events = flatten_with_lineage(decode_mixed(messages, schema), "format")
    return land_stream(events, output, checkpoint)


def ingest_validated(
    messages: DataFrame, wire: WireFormat, output: str, invalid: str, checkpoint: str
) -> DataStreamWriter:
    """Ingest events that pass the producer rules; write the rest to ``invalid`` with rule flags."""
    is_valid = reduce(operator.and_, map(col, RULE_NAMES))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            land_batch(batch.filter(is_valid).drop(*RULE_NAMES), batch_id, output)
            land_batch(batch.filter(~is_valid), batch_id, invalid)

    with_rule_flags = wire.events(messages).withColumns(producer_rules())
    return foreach_batch(with_rule_flags, write_batch, checkpoint, output, invalid)


def route_by_event(
    messages: DataFrame, wire: WireFormat, output: str, checkpoint: str
) -> DataStreamWriter:
    """Write each event type to its own ``route=`` partition, and unknown labels to ``other``.

    Unknown labels are never used as directory names because they may contain any character.
    """
    route = when(has_known_label(), col("event")).otherwise(OTHER_ROUTE)
    routed = wire.events(messages).withColumn("route", route)
    return land_stream(routed, output, checkpoint, "route")


def archive_messages(
    messages: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    """Archive raw messages, partitioned by day, for replay with a ``FolderSource``."""
    with_day = messages.select(
        *MESSAGE_SCHEMA.names, timestamp_to_utc_date("timestamp").alias("day")
    )
    claim_table(messages.sparkSession, output, checkpoint)
    declare_table(messages.sparkSession, output, with_day.schema)
    writer = with_day.writeStream.format("parquet").partitionBy("day")
    return writer.options(path=output, checkpointLocation=checkpoint)


def _land_and_count(
    decoded: DataFrame,
    should_write: Column,
    batch_id: int,
    output: str,
    also: Sequence[str] = (),
    idempotent: bool = True,
) -> BatchReport:
    """Write a batch and collect its counts in one pass, since ``count()`` would decode it again."""
    metrics = Observation()
    observed = decoded.observe(
        metrics,
        count("*").alias("messages"),
        count_if(should_write).alias("records"),
        count_if(col("error") == NULL_VALUE).alias("null_values"),
        count_if(col("error") == MALFORMED).alias("malformed"),
    )
    records = flatten_with_lineage(observed.filter(should_write), *also)
    land_batch(records, batch_id, output, idempotent=idempotent)
    return BatchReport(batch_id, **metrics.get)
