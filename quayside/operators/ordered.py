"""Lag, lead and running aggregates for keys too large for a single window partition.

A regular window sends all rows of a key to one task. Here the caller splits each key's ordered
rows into blocks. Windows are evaluated per block, and only one or two rows per block are shuffled
by key to combine results across blocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lag,
    lead,
    shiftright,
    struct,
    when,
    zeroifnull,
)

_BLOCK_COLUMN = "_block"
_BLOCK_BITS = 16


def block_of(col: Column | str) -> Column:
    """Map an integer column to block IDs, with 65,536 consecutive values per block."""
    return shiftright(col, _BLOCK_BITS)


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    *,
    cut: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` columns with the lag and lead of ``value`` within each key.

    ``value`` must be non-null. Each block must be contiguous in ``order``, which must have no ties.
    If only some keys span multiple blocks, pass a ``cut`` predicate that identifies them so the
    other keys skip the second shuffle.
    """
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order)
    windowed = rows.withColumns({_BLOCK_COLUMN: block, "_value": value}).withColumns(
        {
            "previous": lag("_value").over(block_window),
            "next": lead("_value").over(block_window),
        }
    )
    # Reshuffle only the first and last row of each block to resolve lag and lead across blocks.
    is_resolved = F.col("previous").isNotNull() & F.col("next").isNotNull()
    if cut is not None:
        is_resolved = when(cut, is_resolved).otherwise(True)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = windowed.filter(~is_resolved).withColumns(
        {
            "previous": coalesce("previous", lag("_value").over(key_window)),
            "next": coalesce("next", lead("_value").over(key_window)),
        }
    )
    return (
        windowed.filter(is_resolved).union(boundary_rows).drop(_BLOCK_COLUMN, "_value")
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **sums: str,
) -> DataFrame:
    """Add a running sum, including the current row, for each ``name=column``.

    ``<name>_overall`` holds the total for the key. Each block must be contiguous in ``order``,
    and the key and summed columns must be non-null.
    """
    return _with_running_aggregate(
        rows,
        keys,
        order,
        block,
        sums,
        F.sum,
        lambda local_sum, prefix_sum: local_sum + zeroifnull(prefix_sum),
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **maxima: str,
) -> DataFrame:
    """Add a running maximum for each ``name=column``. See :func:`with_running_sum` for details."""
    return _with_running_aggregate(rows, keys, order, block, maxima, F.max, greatest)


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: dict[str, str],
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, _BLOCK_COLUMN]
    # Spark computes the input once only if both branches below reuse the same shuffle exchange.
    # Filter nulls explicitly, or the join's inferred null checks would apply to just one branch.
    keys_not_null = reduce(
        operator.and_, (F.col(name).isNotNull() for name in block_keys)
    )
    partitioned = (
        rows.withColumn(_BLOCK_COLUMN, block)
        .filter(keys_not_null)
        .repartition(*block_keys)
    )

    key_window = Window.partitionBy(*keys).orderBy("_first")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggs = partitioned.groupBy(*block_keys).agg(
        F.min(struct(*order) if len(order) > 1 else order[0]).alias("_first"),
        *(agg_func(column).alias(name) for name, column in columns.items()),
    )
    prefix_aggs = block_aggs.select(
        *block_keys,
        *(
            agg_func(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in columns
        ),
        *(
            agg_func(name).over(unbounded_window).alias(f"{name}_overall")
            for name in columns
        ),
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = partitioned.withColumns(
        {
            name: agg_func(column).over(running_window)
            for name, column in columns.items()
        }
    )
    return local_aggs.join(prefix_aggs, block_keys, "left").select(
        *rows.columns,
        *(
            combine_func(F.col(name), F.col(f"_earlier_{name}")).alias(name)
            for name in columns
        ),
        *(f"{name}_overall" for name in columns),
    )
