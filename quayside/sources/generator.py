"""Synthetic events for load tests, as a table of any size or as a fixed-rate stream.

Every random field is derived from a hash of the seed and the row id, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    cos,
    expr,
    get,
    greatest,
    lit,
    log,
    lower,
    lpad,
    pmod,
    rint,
    sqrt,
    unix_millis,
    xxhash64,
)

from quayside.functions.clock import SECOND_MS
from quayside.schemas import EVENT_LABELS

# Match producer traffic: 20 events per second, user ids of "u_" plus six characters from [a-z0-9],
# and normally distributed amounts with mean 10 and standard deviation 5.
DEFAULT_RATE = 20
_USER_PREFIX = "u_"
_USER_LENGTH = 6
_USER_RADIX = 36
_AMOUNT_MEAN = 10.0
_AMOUNT_STDDEV = 5.0

_UNIFORM_BITS = 52


def generate_events(
    spark: SparkSession, count: int, seed: int, start_ms: int, rate: int = DEFAULT_RATE
) -> DataFrame:
    """Generate ``count`` events with an ``id``, at ``rate`` per second starting at ``start_ms``."""
    elapsed_ms = expr(f"id * {SECOND_MS} div {_at_least_one(rate)}")
    return _with_random_fields(
        spark.range(count).withColumn("ts", start_ms + elapsed_ms), seed
    )


def event_stream(
    spark: SparkSession, rate: int = DEFAULT_RATE, seed: int | None = None
) -> DataFrame:
    """Return an unbounded stream of ``rate`` events per second, randomly seeded by default."""
    rate_stream = spark.readStream.load(
        format="rate", rowsPerSecond=_at_least_one(rate)
    )
    rows = rate_stream.select(
        col("value").alias("id"), unix_millis("timestamp").alias("ts")
    )
    return _with_random_fields(rows, secrets.randbits(63) if seed is None else seed)


def _at_least_one(rate: int) -> int:
    return max(1, int(rate))


def _with_random_fields(rows: DataFrame, seed: int) -> DataFrame:
    def random_int(bound: int, salt: str) -> Column:
        return pmod(xxhash64(lit(f"{seed}:{salt}"), "id"), lit(bound))

    def uniform(salt: str) -> Column:
        return (random_int(2**_UNIFORM_BITS, salt) + 0.5) / 2**_UNIFORM_BITS

    digits = conv(random_int(_USER_RADIX**_USER_LENGTH, "user"), 10, _USER_RADIX)
    user = concat(lit(_USER_PREFIX), lpad(lower(digits), _USER_LENGTH, "0"))
    event = get(
        lit(list(EVENT_LABELS)), random_int(len(EVENT_LABELS), "event").cast("int")
    )
    # Box-Muller transform (1958): convert two uniform samples into a standard normal sample.
    normal = sqrt(-2 * log(uniform("radius"))) * cos(2 * math.pi * uniform("angle"))
    amount = (
        rint(greatest(_AMOUNT_MEAN + _AMOUNT_STDDEV * normal, lit(0.0)) * 100) / 100
    )
    return rows.select(
        "id", user.alias("user"), event.alias("event"), amount.alias("amount"), "ts"
    )
