"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode, when

from quayside.operators.skew import lookup_join
from quayside.storage import materialize


def connected_components(edges_df: DataFrame, *group_keys: str) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as its ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. Node IDs are scoped by
    ``group_keys``. Root nodes have no output row.
    """
    edges_df = materialize(
        edges_df.select(*group_keys, "node", "parent").distinct(), "links"
    )
    while not _is_star_forest(edges_df, group_keys):
        edges_df = materialize(
            _small_star(_large_star(edges_df, group_keys), group_keys), "links"
        )
    return edges_df


def _large_star(edges_df: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Redirect each edge to its parent's minimum parent. Shared parents can skew the join key."""
    min_parents_df = _lowest_parents(edges_df, group_keys).withColumnRenamed(
        "node", "parent"
    )
    return lookup_join(edges_df, min_parents_df, [*group_keys, "parent"]).select(
        *group_keys, "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Connect each node, and each of its other parents, to its minimum parent."""
    source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return (
        lookup_join(
            edges_df, _lowest_parents(edges_df, group_keys), [*group_keys, "node"]
        )
        .select(*group_keys, source_node.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _lowest_parents(edges_df: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    return edges_df.groupBy(*group_keys, "node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges_df: DataFrame, group_keys: tuple[str, ...]) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        *group_keys, posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    role_counts_df = endpoints_df.groupBy(*group_keys, "end").agg(
        (count_if(col("is_parent") == 0) + F.max("is_parent")).alias("roles")
    )
    return role_counts_df.filter(col("roles") > 1).isEmpty()
