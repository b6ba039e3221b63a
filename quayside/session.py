"""Spark session setup for the CLI."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession


def build_session(
    name: str = "quayside", conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution, which large joins rely on to handle skew."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Jobs rebuild their query plans for every batch, and capturing call sites slows that down.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.config(
        conf=SparkConf().setAll(list(settings.items()))
    )
    return builder.appName(name).getOrCreate()
