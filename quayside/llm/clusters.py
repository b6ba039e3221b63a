"""Aggregate the links found by each task into a connected component and link count per row.

Exact duplicates are first merged into one node with a ``copies`` count. Instead of emitting every
link, a task emits one row per linked node, with the node's parent in a spanning forest and the
number of rows it links to. Output is therefore linear, rather than quadratic, in the size of a
group of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
    zeroifnull,
)

from quayside.llm.columns import salted_left_join
from quayside.operators.components import connected_components
from quayside.storage import ScratchSpace

LINK_SUMMARY_SCHEMA = "node long, parent long, links long"


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate links into one :data:`LINK_SUMMARY_SCHEMA` row per linked node.

    ``left`` and ``right`` are indices into ``nodes`` and must list each link only once.
    """
    size = len(nodes)
    link_counts = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    linked_indices = np.flatnonzero(link_counts)
    parents = nodes[_connected_components(size, left, right)[linked_indices]]
    columns = [
        nodes[linked_indices],
        parents,
        link_counts[linked_indices].astype(np.int64),
    ]
    return pa.table(columns, names=["node", "parent", "links"])


def find_component_roots(link_summary: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's root as ``parent``.

    The root is the smallest node in the component and has no row of its own.
    """
    forest = link_summary.filter(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    return connected_components(forest)


def label_components(
    rows: DataFrame,
    id_column: str,
    nodes: DataFrame,
    link_summary: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``component_id``, ``n_links``, ``kept`` and the component's ``root`` node to ``rows``.

    A row's ``key`` identifies its node, or is null if the row cannot be linked. ``nodes`` must have
    ``key``, ``node``, ``copies`` and ``lowest_id`` columns; any others are passed through.
    """
    with_roots = scratch.table(
        nodes.join(
            link_summary.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(find_component_roots(link_summary), "node", "left")
        .withColumn("root", coalesce("parent", "node"))
        .drop("node", "parent"),
        "rooted",
    )
    min_ids = (
        with_roots.filter(isnotnull("links"))
        .groupBy("root")
        .agg(F.min("lowest_id").alias("min"))
    )
    labels = salted_left_join(with_roots, min_ids, ["root"]).withColumns(
        {
            "component_id": coalesce("min", "lowest_id"),
            "n_links": zeroifnull("links") + col("copies") - 1,
        }
    )
    component_id = when(isnull("key"), col(id_column)).otherwise(col("component_id"))
    return (
        salted_left_join(
            rows, labels.drop("min", "lowest_id", "links", "copies"), ["key"]
        )
        .withColumn("component_id", component_id)
        .withColumn("n_links", zeroifnull("n_links"))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )


def _connected_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
