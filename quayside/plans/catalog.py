"""Plan discovery and loading of the reference SQL that defines each plan's expected result."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    audits,
    avro,
    ingestion,
    insights,
    learning,
    live,
    publishing,
    repairs,
)

Plan = Callable[[SparkSession, str], DataFrame]

_FRAGMENTS_DIR = Path(__file__).parent / "fragments"


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            publishing,
            avro,
            live,
            repairs,
            audits,
            insights,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def expected_sql(plan: Plan) -> str | None:
    """Load the DuckDB query stored next to a plan, or ``None`` if it has no exact expected result.

    ``{{name(x)}}`` expands to the shared fragment ``name``, with ``x`` substituted for ``$input``.
    """
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return _expand_fragments(sql_path.read_text()) if sql_path.exists() else None


def _expand_fragments(sql: str) -> str:
    def render_fragment(match: re.Match) -> str:
        fragment_sql = (
            (_FRAGMENTS_DIR / f"{match[1]}.sql").read_text().replace("$input", match[2])
        )
        return f"(\n{_expand_fragments(fragment_sql)})"

    return re.sub(r"\{\{(\w+)\((\w+)\)\}\}", render_fragment, sql)
