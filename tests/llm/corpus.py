"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.samples import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row row_key count node score start offset kept root copies tie part ids size content "
    "component_id spans runs toxic fold payload original group json calls vector cell"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ré wo xi zu pe da".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and duplicate texts, and null, duplicate and extreme IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "ONE"),
        (905, "Ünḯ ΣΑΣ 中文 😀 it's\x00 <|endoftext|> 12,5"),
        (906, random_text(906, 30_000)),
        (907, "x" * 5000),
        (908, random_text(908, 60)),
        (908, random_text(908, 60)),
        (909, random_text(909, 50)),
        (909, random_text(910, 50)),
        (None, random_text(911, 50)),
        (None, random_text(908, 60)),
        (None, None),
        (-(2**63), random_text(912, 9)),
        (2**63 - 1, random_text(912, 9)),
    ]


def make_df_with_extra_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def connected_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest ID in each row's connected component, given an adjacency matrix."""
    reachability = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    for _ in range(len(ids).bit_length()):
        reachability = np.minimum(reachability @ reachability, 1)
    return [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachability
    ]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, end_id: int, path: str | None = None) -> list[int]:
    encoded = _tokenizer(path or tokenizer_file()).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, end_id]


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
