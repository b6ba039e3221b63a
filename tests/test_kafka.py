"""Options and records passed to Spark's Kafka connector. No broker is needed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import struct

from quayside.operators.envelope import lineage_columns
from quayside.schemas import MESSAGE_SCHEMA
from quayside.sinks.topics import KafkaSink
from quayside.sources.topics import KafkaSource
from tests.samples import MIDNIGHT_MS, make_df, make_message

# Placeholder address; nothing connects to it.
BROKER = "broker.invalid:9092"


def test_source_defaults_to_latest_and_100_offsets_per_trigger():
    assert KafkaSource(BROKER, "shop").options() == {
        "kafka.bootstrap.servers": BROKER,
        "subscribe": "shop",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
        "failOnDataLoss": "true",
    }


def test_source_options_can_be_overridden():
    extra_options = {"kafka.isolation.level": "read_committed"}
    options = KafkaSource(
        BROKER, "a,b", "earliest", 10**7, 64, extra_options=extra_options
    ).options()
    expected = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10000000",
        **extra_options,
    }
    assert options.items() >= {**expected, "minPartitions": "64"}.items()


def test_start_offsets_cover_every_partition_of_subscribed_topics(spark):
    rows = [("shop", 0, 2**40), ("shop", 0, 5), ("shop", 1, None), ("other", 0, 9)]
    start_offsets = make_df(
        spark, "topic string, partition int, next_offset bigint", rows
    )
    options = KafkaSource(
        BROKER, "shop", start_offsets, partition_counts={"shop": 3}
    ).options()
    assert json.loads(options["startingOffsets"]) == {
        "shop": {"0": 2**40, "1": -2, "2": -2}
    }
    assert options["failOnDataLoss"] == "true"


def test_skip_lost_offsets_disables_fail_on_data_loss():
    options = KafkaSource(BROKER, "shop", skip_lost_offsets=True).options()
    assert options["failOnDataLoss"] == "false"


@pytest.mark.parametrize("topic", ["shop", "absent"])
def test_rejects_start_offsets_with_missing_partitions(spark, topic):
    start_offsets = make_df(
        spark, "topic string, partition int, next_offset bigint", [("shop", 1, 5)]
    )
    with pytest.raises(ValueError, match=f"lacks partitions of {topic}"):
        KafkaSource(BROKER, topic, start_offsets).options()


def test_rejects_unknown_start_position():
    with pytest.raises(ValueError, match="newest"):
        KafkaSource(BROKER, "shop", start="newest")


def test_sink_defaults_to_acks_all_with_idempotence_and_linger():
    assert KafkaSink(BROKER).options() == {
        "kafka.bootstrap.servers": BROKER,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.linger.ms": "5",
    }


def test_sink_records_omit_partition_and_include_lineage_headers(spark):
    messages = make_df(
        spark, MESSAGE_SCHEMA, [make_message(7, b"v", b"k", partition=2)]
    )
    sink = KafkaSink(BROKER)
    assert sink.records(messages).dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]

    record = sink.records(
        messages.withColumn("origin", struct(*lineage_columns()))
    ).first()
    assert dict(record.headers) == {
        "origin.topic": b"shop",
        "origin.partition": b"2",
        "origin.offset": b"7",
        "origin.timestamp": b"%d" % MIDNIGHT_MS,
    }
