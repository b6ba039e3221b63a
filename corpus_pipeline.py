"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory, which also
contains the ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.

Every stage treats null text as empty, processes long text without truncation, and returns empty
output for empty input. Rows are never dropped because of a null in any column, and extra columns
never affect the logic, regardless of their names. Duplicate rows and rows with the same id are
evaluated independently; only the near-duplicate stage deduplicates, keeping one row even on id ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.jaccard import drop_near_duplicates
from quayside.llm.plans import (
    pack_documents,
    get_pseudonym_key,
    read_input,
    train_model_from_labels,
)
from quayside.llm.pseudonyms import pseudonymize
from quayside.llm.toxicity import drop_toxic
from quayside.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, treating null text as empty."""
    return drop_toxic(docs, train_model_from_labels(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Blank documents are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Those with no words are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` if present. No rows are dropped."""
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's position and token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
