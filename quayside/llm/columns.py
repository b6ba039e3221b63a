"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from quayside.operators import skew

_MAX_BROADCAST_BYTES = 2 * 2**20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return documents.select(col("doc_id").cast("long"), _text_or_empty().alias("text"))


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(_text_or_empty())


def row_key() -> Column:
    """Hash a document's id and text to a 64-bit surrogate key, as ids may be null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), _text_or_empty()).alias("row_key")


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions, and add its ``row_key``."""
    return documents.select(struct("*").alias("row"), row_key())


def drop_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``keys``, preserving all columns."""
    keys_to_drop = skew.broadcast_if_small(keys.select("row_key"))
    return (
        wrap_with_row_key(documents)
        .join(keys_to_drop, "row_key", "anti")
        .select("row.*")
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], counts: str | None = None
) -> DataFrame:
    """Left-join a lookup table that grows with the corpus, salting unless it can be broadcast."""
    return skew.lookup_join(rows, lookup, on, _MAX_BROADCAST_BYTES, counts=counts)


def num_splits(size: Column | str, limit: int) -> Column:
    """Return the number of splits needed to divide ``size`` into parts of at most ``limit``."""
    size = col(size) if isinstance(size, str) else size
    return greatest(ceil(size / limit), lit(1))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
