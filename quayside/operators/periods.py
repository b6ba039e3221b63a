"""Gap-based merging of events and activity intervals, as used in sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from quayside.functions.clock import floor_to


def merge_intervals(
    intervals: DataFrame, key_col: str, max_gap: int, *sum_cols: str
) -> DataFrame:
    """Merge each key's ``[start_ts, end_ts]`` intervals that are at most ``max_gap`` apart.

    ``sum_cols`` are summed per merged interval, and the result can be merged with more intervals.
    Intervals starting in the same time bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. The window sees one row per bucket, even for hot keys.
    """
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = intervals.groupBy(
        key_col, floor_to(col("start_ts"), max_gap).alias("slot")
    ).agg(*agg_exprs)

    key_window = Window.partitionBy(key_col).orderBy("slot")
    previous_max_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_id = count_if("after_pause").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("after_pause", col("start_ts") - previous_max_end > max_gap)
        .withColumn("period", interval_id)
        .groupBy(key_col, "period")
        .agg(*agg_exprs)
        .drop("period")
    )
