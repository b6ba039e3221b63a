"""Utilities for computing topic partition positions, offset counts and offset gaps.

Offsets are nearly consecutive, so they are packed into 64-bit bitmap words before any shuffle.
This shuffles one row for up to 64 messages and avoids sorting a whole partition in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    getbit,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    substring_index,
    when,
    zeroifnull,
)

from quayside.operators.ordered import block_of, with_lag_and_lead, with_running_sum
from quayside.operators.skew import broadcast_if_small
from quayside.schemas import TOPIC_PARTITION_COLUMNS

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (maximum offset + 1) as ``next_offset``."""
    return messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        (F.max("offset") + 1).alias("next_offset")
    )


def committed_offsets(batch_ranges: DataFrame) -> DataFrame:
    """Return the ``next_offset`` to resume each partition from, null if no batch was committed."""
    committed_end = when(col("commit_ts").isNotNull(), col("end_offset"))
    return batch_ranges.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.max(committed_end).alias("next_offset")
    )


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Filter batch or streaming messages to those at or above their partition's ``next_offset``.

    Partitions without a start offset are not filtered.
    """
    return (
        messages.join(
            broadcast_if_small(start_offsets), list(TOPIC_PARTITION_COLUMNS), "left"
        )
        .filter(col("next_offset").isNull() | (col("offset") >= col("next_offset")))
        .select(*messages.columns)
    )


def build_offset_bitmaps(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Build an offset bitmap for each ``name=condition``, one row per partition and ``word``."""
    return _by_word(rows).agg(
        *(
            bit_or(when(condition, _offset_bitmask()).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def count_offsets(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and distinct ``offsets`` in each partition, and find its ``last_offset``."""
    word_stats = _by_word(rows).agg(
        count("*").alias("rows"),
        bit_count(bit_or(_offset_bitmask())).alias("offsets"),
        F.max("offset").alias("last_offset"),
    )
    return word_stats.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("rows", "offsets")),
        F.max("last_offset").alias("last_offset"),
    )


def aggregate_by_offset_word(
    rows: DataFrame,
    group_cols: Sequence[str],
    subgroup_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Compute ``agg_exprs`` per group, subgroup, topic partition and offset bitmap word.

    ``messages`` counts only the offsets not seen in an earlier subgroup, so summing it over a
    group gives that group's distinct message count.
    """
    word_keys = list(dict.fromkeys([*group_cols, *TOPIC_PARTITION_COLUMNS, "word"]))
    preceding_window = (
        Window.partitionBy(*word_keys)
        .orderBy(*subgroup_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unseen_mask = bitwise_not(zeroifnull(bit_or("mask").over(preceding_window)))
    return (
        rows.withColumn("word", shiftright("offset", _WORD_SHIFT))
        .groupBy(*word_keys, *subgroup_cols)
        .agg(bit_or(_offset_bitmask()).alias("mask"), *agg_exprs)
        .withColumn("messages", bit_count(col("mask").bitwiseAND(unseen_mask)))
    )


def count_offsets_below(
    boundaries: DataFrame, offset_col: str, bitmaps: DataFrame
) -> DataFrame:
    """Add a column to ``boundaries`` for each bitmap, counting its offsets below ``offset_col``.

    Subtracting two such counts gives the number of offsets in a range, which avoids a range join
    regardless of range width or overlap.
    """
    word_keys = [*TOPIC_PARTITION_COLUMNS, "word"]
    bitmap_cols = [name for name in bitmaps.columns if name not in word_keys]
    keyed_boundaries = boundaries.withColumn(
        "word", shiftright(offset_col, _WORD_SHIFT)
    )
    padded_bitmaps = (
        bitmaps.unionByName(
            keyed_boundaries.select(*word_keys).dropna(), allowMissingColumns=True
        )
        .groupBy(*word_keys)
        .agg(*(zeroifnull(bit_or(name)).alias(name) for name in bitmap_cols))
        .withColumns({f"{name}_size": bit_count(name) for name in bitmap_cols})
    )
    sum_cols = {f"{name}_through": f"{name}_size" for name in bitmap_cols}
    running_counts = with_running_sum(
        padded_bitmaps, TOPIC_PARTITION_COLUMNS, ["word"], block_of("word"), **sum_cols
    )

    def count_below(name: str) -> Column:
        remaining_bits = call_function(
            "shiftrightunsigned", col(name), _bit_index(col(offset_col))
        )
        return (col(f"{name}_through") - bit_count(remaining_bits)).alias(name)

    return keyed_boundaries.join(running_counts, word_keys, "left").select(
        *boundaries.columns, *map(count_below, bitmap_cols)
    )


def find_offset_gaps(rows: DataFrame) -> DataFrame:
    """Return the inclusive ranges of missing offsets between each partition's observed offsets."""
    bitmap = col("present")
    bit_index = col("place")
    run_starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    shifted_bits = F.bin(call_function("shiftrightunsigned", bitmap, bit_index))
    run_length = length(substring_index(shifted_bits, "0", -1))
    first_offset = col("word") * _WORD_BITS + bit_index
    runs = (
        build_offset_bitmaps(rows, present=lit(True))
        .withColumn("place", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter(getbit(run_starts, bit_index) == 1)
        .select(
            *TOPIC_PARTITION_COLUMNS,
            first_offset.alias("first"),
            (first_offset + (run_length - 1)).alias("last"),
        )
    )
    return (
        with_lag_and_lead(
            runs, TOPIC_PARTITION_COLUMNS, ["first"], block_of("first"), col("first")
        )
        .select(
            *TOPIC_PARTITION_COLUMNS,
            (col("last") + 1).alias("first_missing"),
            (col("next") - 1).alias("last_missing"),
            (col("next") - col("last") - 1).alias("missing"),
        )
        .filter(col("missing") > 0)
    )


def _by_word(rows: DataFrame) -> GroupedData:
    return rows.groupBy(
        *TOPIC_PARTITION_COLUMNS, shiftright("offset", _WORD_SHIFT).alias("word")
    )


def _offset_bitmask() -> Column:
    return call_function("shiftleft", lit(1).cast("long"), _bit_index(col("offset")))


def _bit_index(offset: Column) -> Column:
    return offset.bitwiseAND(_WORD_BITS - 1).cast("int")
