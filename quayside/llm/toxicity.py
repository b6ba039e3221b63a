"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labeled data, so it covers the same languages. Training features use
out-of-fold lexicons, and the calibration is fitted to out-of-fold margins. This avoids target
leakage, so each stage is trained on inputs like those it will get for unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.abuse_features import EVIDENCE_TIERS, Lexicon, WordBatch
from quayside.llm.arrays import (
    byte_lengths,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    split_batches,
)
from quayside.llm.boosting import Calibration, Forest, fit_calibration, fit_forest
from quayside.llm.columns import select_id_and_text, sanitized_text
from quayside.llm.words import hash_ngrams, hash_whitespace_tokens
from quayside.storage import ScratchSpace

_NUM_FOLDS = 5
_CHUNK_BYTES = 2 * 2**20
_MIN_PRECISION = 0.8
_SHINGLE_SIZE = 5

# Document frequency columns for a term: the number of clean and toxic texts in each fold.
_CLASSES = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    forest: Forest
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.empty(len(texts))
        for rows in slice_by_weight(byte_lengths(texts), _CHUNK_BYTES):
            features = WordBatch(texts[rows]).features(self.lexicon)
            scores[rows] = self.calibration.apply(self.forest.margins(features))
        return scores


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_rows`` labeled texts are sampled by hash, and the lexicon keeps the top
    ``max_terms`` terms. Spark counts the terms and computes the features; only these two bounded
    tables are collected to the driver. Features are derived from the text alone.

    Null ids and other label values are ignored. Exact duplicates and most near-duplicates are merged
    into one example, which is toxic if any of their labels is. Without deduplication, all their rare
    words would enter the lexicon. With only one class, every score equals that class; with no
    examples, every score is 0.
    """
    with ScratchSpace(documents.sparkSession, "toxicity") as scratch:
        examples = scratch.table(
            _sample_training_examples(documents, labels, max_rows), "examples"
        )
        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, max_terms)
        features_df = examples.mapInArrow(
            partial(_extract_features, lexicons=out_of_fold_lexicons),
            "draw long, fold long, toxic int, row array<double>",
        )
        table = features_df.orderBy("draw").limit(max_rows).toArrow()
    num_features = WordBatch(pa.array([""])).features(lexicon).shape[1]
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, num_features)
    )
    folds = table["fold"].to_numpy()
    targets = table["toxic"].to_numpy()

    out_of_fold_margins = np.empty(len(features))
    for holdout in (folds == fold for fold in range(_NUM_FOLDS)):
        out_of_fold_margins[holdout] = fit_forest(
            features[~holdout], targets[~holdout]
        ).margins(features[holdout])
    return ToxicityModel(
        lexicon,
        fit_forest(features, targets),
        fit_calibration(out_of_fold_margins, targets),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the toxicity probability of each document's full text.

    Preserves all rows and columns and does not shuffle. Null text is scored as an empty string,
    identical texts get the same score regardless of id, and empty input produces empty output.
    """
    return documents.withColumn(column, _toxicity_score(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return documents.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return arrow_udf(predict_toxicity, "double")(sanitized_text())


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    label = col("toxic").cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitized_text())
        .withColumn("sketch", arrow_udf(_compute_minhashes, "long")("text"))
        .groupBy("sketch")
        .agg(F.max(struct("toxic", "text")).alias("example"))
        .select("example.*", xxhash64("sketch").alias("draw"))
        .withColumn("fold", pmod("draw", lit(_NUM_FOLDS)))
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates are likely to share."""
    minhashes = np.zeros(len(texts), np.uint64)
    for rows in slice_by_weight(byte_lengths(texts), _CHUNK_BYTES):
        shingles, counts = hash_ngrams(
            *hash_whitespace_tokens(texts[rows]), _SHINGLE_SIZE, short=True
        )
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        minhashes[rows][counts > 0] = np.minimum.reduceat(shingles, starts)
    return pa.array(minhashes.view(np.int64))


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""
    toxic_count, total_count = examples.agg(
        zeroifnull(F.sum("toxic")), count("*")
    ).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    term_counts = (
        examples.mapInArrow(
            _count_terms, "term string, " + " long, ".join(_CLASSES) + " long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    ratios = array(
        *(
            _log_likelihood_ratio(holdout_fold, base_rate)
            for holdout_fold in [*range(_NUM_FOLDS), None]
        )
    )
    top_terms = (
        term_counts.select("term", ratios.alias("evidence"))
        .filter(array_max("evidence") >= EVIDENCE_TIERS[0])
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].combine_chunks().cast(pa.string())
    evidence = (
        top_terms["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return [Lexicon(terms, term_scores.copy()) for term_scores in evidence.T]


def _log_likelihood_ratio(holdout_fold: int | None, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate.

    Terms whose toxic rate is below ``_MIN_PRECISION`` or the base rate score 0.
    """
    clean_count, toxic_count = (
        sum(
            col(f"{label}_{fold}") for fold in range(_NUM_FOLDS) if fold != holdout_fold
        )
        for label in ("clean", "toxic")
    )
    toxic_rate = try_divide(toxic_count, toxic_count + clean_count)
    ratio = toxic_count * log(toxic_rate / base_rate) + zeroifnull(
        clean_count * log((1 - toxic_rate) / (1 - base_rate))
    )
    return when(toxic_rate >= max(_MIN_PRECISION, base_rate), ratio).otherwise(0.0)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        classes = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        terms, counts = WordBatch(chunk["text"]).text_counts(classes, len(_CLASSES))
        yield pa.record_batch([terms, *counts.T], names=["term", *_CLASSES])


def _extract_features(
    batches: Iterable[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _NUM_FOLDS * _CHUNK_BYTES):
        folds = chunk["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = chunk.filter(folds == fold)
            features = WordBatch(fold_batch["text"]).features(lexicons[fold])
            feature_vectors = to_list_array(
                features.ravel(), np.full(len(features), features.shape[1])
            )
            yield fold_batch.select(["draw", "fold", "toxic"]).append_column(
                "row", feature_vectors
            )
