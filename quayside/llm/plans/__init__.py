"""Run the corpus operators with production settings on a directory of ``<name>.parquet`` tables.

Output files are written to a new directory under ``spark.checkpoint.dir``. The ``TOKENIZER_DIR``
environment variable points to the tokenizer directory.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, octet_length, sha2, size, substr

from quayside.llm.decontamination import find_contamination
from quayside.llm.embeddings import near_duplicate_vectors
from quayside.llm.jaccard import jaccard_components
from quayside.llm.packing import ID_BYTES, pack_sequences
from quayside.llm.pseudonyms import pseudonymize
from quayside.llm.repeats import remove_repeats
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from quayside.llm.warc import read_archives, write_archives
from quayside.storage import work_folder

SECRET_CONFIG_KEY = "spark.quayside.pseudonymSecret"
TOKENIZER_FILE = "word_bpe_49k.json"

_INSECURE_DEFAULT_KEY = "for trial runs only"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the secret set in ``SECRET_CONFIG_KEY``, or warn and use an insecure default."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return key or _INSECURE_DEFAULT_KEY


def train_model_from_labels(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_input(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~_is_holdout()))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and report the PII types replaced."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(
        documents, get_pseudonym_key(spark), kinds_column="kinds"
    )
    return pseudonymized.withColumn("n_replaced", size("kinds").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each record's type and payload metadata."""
    output_dir = work_folder(spark, "archives")
    write_archives(
        read_input(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    records = read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's position and checksum."""
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        read_input(spark, data_dir, "documents"), output_dir, tokenizer_path(), end_id=2
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.9 on 3-word shingles."""
    documents = read_input(spark, data_dir, "documents")
    return jaccard_components(documents, shingle_words=3, threshold=0.9)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component at cosine similarity 0.98 within its label."""
    return near_duplicate_vectors(
        read_input(spark, data_dir, "embeddings"), cosine=0.98
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    return remove_repeats(read_input(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    return pack_documents(read_input(spark, data_dir, "documents")).drop("ids")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with ``ids`` and checksum."""
    sequences = pack_sequences(documents, tokenizer_path(), end_id=1, length=2048)
    byte_offset, byte_length = (
        ID_BYTES * col(name).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn("ids", substr("ids", byte_offset + 1, byte_length)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class and holdout flag."""
    documents = read_input(spark, data_dir, "documents")
    return score_toxicity(
        documents, train_model_from_labels(documents, data_dir)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half of a benchmark item, with the matched item and position."""
    documents, benchmark = (
        read_input(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


PLANS = (
    pseudonymized_documents,
    archived_pages,
    tokenized_documents,
    similar_documents,
    similar_embeddings,
    repeated_passages,
    packed_pieces,
    toxicity_scores,
    contaminated_documents,
)
