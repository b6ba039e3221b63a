"""Payload audits: schema drift, suspect records and comparisons of JSON and Avro topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    log1p,
    map_keys,
    octet_length,
    posexplode,
    reverse,
    signum,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructType

from quayside.functions.avro import datum_size
from quayside.functions.clock import timestamp_to_utc_date
from quayside.functions.events import finite_amount, has_known_label, is_complete
from quayside.functions.json import member_name, member_type, members
from quayside.operators.codecs import AVRO, JSON, WireFormat, decode_avro
from quayside.operators.ordered import with_running_sum
from quayside.operators.skew import lookup_join
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.storage import materialize

_BLOCKS_PER_LOG_UNIT = 1024


def json_schema_drift(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """List each topic's top-level JSON fields and types, flagging those that match ``schema``."""
    expected_types = create_map(
        *(
            lit(part)
            for field in schema
            for part in (
                field.name,
                "string" if field.dataType == StringType() else "number",
            )
        )
    )
    keys = map_keys("members")
    reversed_keys_if_dupes = when(
        size(array_distinct(keys)) < size(keys), reverse(keys)
    )
    last_position = size("repeating") - array_position("repeating", col("name"))
    return (
        messages.select("topic", "timestamp", explode(array(members(col("value")))))
        .withColumnRenamed("col", "members")
        .withColumn("repeating", reversed_keys_if_dupes)
        .select("*", posexplode("members").alias("place", "name", "member"))
        .filter(col("repeating").isNull() | (col("place") == last_position))
        .withColumn("field", member_name(col("name")))
        .withColumn("json_type", member_type(col("member")))
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn(
            "expected", expected_types[col("field")].eqNullSafe(col("json_type"))
        )
    )


def suspect_avro_records(messages: DataFrame) -> DataFrame:
    """Find records with trailing bytes or no text, which still decode as Avro has no checksum."""
    is_blank = (col("data.user") == "") & (col("data.event") == "")
    return (
        decode_avro(messages)
        .filter((col("trailing_bytes") > 0) | is_blank)
        .select(
            *MESSAGE_ID_COLUMNS,
            octet_length("value").cast("long").alias("value_bytes"),
            "trailing_bytes",
            is_blank.alias("blank"),
        )
    )


def avro_savings(json_messages: DataFrame) -> DataFrame:
    """Compare the JSON size of each topic's complete events with their Avro-encoded size."""
    return (
        JSON.events(json_messages, "value")
        .filter(is_complete())
        .withColumn("avro_bytes", datum_size(EVENT_SCHEMA))
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("value")).alias("json_bytes"),
            F.sum("avro_bytes").alias("avro_bytes"),
            F.max("avro_bytes").alias("max_avro_bytes"),
        )
        .withColumn("saving", 1 - col("avro_bytes") / col("json_bytes"))
    )


def migration_parity(json_messages: DataFrame, avro_messages: DataFrame) -> DataFrame:
    """Count events matched, changed or missing in the other format, per format, topic and day.

    Duplicates are aggregated before the formats are compared to avoid a many-to-many join.
    """

    def get_complete_events(wire_format: WireFormat, messages: DataFrame) -> DataFrame:
        source_cols = [
            lit(wire_format.name).alias("format"),
            "topic",
            timestamp_to_utc_date("kafka_ts").alias("day"),
        ]
        return (
            wire_format.events(messages)
            .filter(is_complete())
            .select(*EVENT_SCHEMA.names, *source_cols)
        )

    def find_common_keys(flag_col: str, *key_cols: str) -> DataFrame:
        in_both_formats = (F.min("format") != F.max("format")).alias(flag_col)
        return materialize(
            counts_df.groupBy(*key_cols).agg(in_both_formats).filter(flag_col), flag_col
        )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    events_df = get_complete_events(JSON, json_messages).union(
        get_complete_events(AVRO, avro_messages)
    )
    counts_df = materialize(
        events_df.groupBy(*events_df.columns).count(), "event-copies"
    )
    join_keys = ("ts", "user", "event")
    paired_df = lookup_join(
        counts_df, find_common_keys("paired", *join_keys), join_keys
    )
    return (
        paired_df.join(
            find_common_keys("equal", *EVENT_SCHEMA.names), EVENT_SCHEMA.names, "left"
        )
        .fillna(False, ["paired", "equal"])
        .groupBy("format", "topic", "day")
        .agg(
            F.sum("count").alias("messages"),
            count_messages_if(col("equal")).alias("matched"),
            count_messages_if(col("paired") & ~col("equal")).alias("changed"),
            count_messages_if(~col("paired")).alias("alone"),
        )
    )


def amount_drift(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between old and new amounts per event type."""

    def select_amounts(events: DataFrame, is_old: bool) -> DataFrame:
        valid_df = events.filter(has_known_label() & finite_amount().isNotNull())
        return valid_df.select("event", "amount", lit(is_old).alias("is_old"))

    histogram_df = (
        select_amounts(old_events, True)
        .union(select_amounts(new_events, False))
        .groupBy("event", "amount")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    bucket = floor(signum("amount") * log1p(F.abs("amount")) * _BLOCKS_PER_LOG_UNIT)
    samples = ("old", "new")
    cumulative_df = with_running_sum(
        histogram_df,
        ["event"],
        ["amount"],
        bucket,
        **{f"{sample}_below": sample for sample in samples},
    )
    old_cdf, new_cdf = (try_divide(f"{s}_below", f"{s}_below_overall") for s in samples)
    means = (
        try_divide(F.sum(col(sample) * col("amount")), F.sum(sample))
        for sample in samples
    )
    return (
        cumulative_df.groupBy("event")
        .agg(
            *(F.sum(sample).alias(f"{sample}_count") for sample in samples),
            *(mean.alias(f"{sample}_mean") for sample, mean in zip(samples, means)),
            F.max(F.abs(old_cdf - new_cdf)).alias("distance"),
        )
        .filter(col("distance").isNotNull())
    )
