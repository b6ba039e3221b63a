"""Helpers for inspecting shuffles in a physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle in the plan."""
    return [set(shuffle.schema().fieldNames()) for shuffle in _iter_shuffle_nodes(rows)]


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the total number of shuffle records read."""
    rows.collect()
    return sum(
        shuffle.metrics().apply("recordsRead").value()
        for shuffle in _iter_shuffle_nodes(rows)
    )


def _iter_shuffle_nodes(rows: DataFrame) -> Iterator:
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
