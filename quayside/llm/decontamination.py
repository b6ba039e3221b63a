"""Detect benchmark items in a corpus by greedy string tiling, even if their parts are reordered.

A seed is a word n-gram of the minimum tile length, so every word in a tile belongs to a seed shared
by the item and the document. A Bloom filter of bounded size reduces each document to these
candidate words. Document seeds are then joined to item seeds, and only pairs that could reach the
coverage threshold are tiled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    min_by,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    split_batches,
)
from quayside.llm.columns import row_key, sanitized_text, drop_rows_by_key
from quayside.llm.tiling import greedy_string_tiling
from quayside.llm.words import hash_ngrams, hash_words
from quayside.operators.skew import lookup_join
from quayside.storage import ScratchSpace, materialize

STOCK_PHRASE_USES = 16

_MAX_BATCH_BYTES = 2**19
_MAX_BLOOM_WORDS = 2**21
_BLOOM_SHIFTS = (46, 52, 58)

_TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Flag documents that cover at least ``threshold`` of the words of a ``benchmark`` item.

    Matching ignores case and punctuation, and each tile spans at least ``min_match`` words.
    Returns each row's ``doc_id``, a ``contaminated`` flag and the matching item count ``n_items``.
    ``item_id``, ``coverage`` and ``tiles`` (in word offsets) describe the best match, with ties
    broken by the smallest id. Clean rows have a coverage of 0 and null ``item_id`` and ``tiles``.

    On either side, text that is null, empty or shorter than a tile never matches. Long texts are
    not truncated. Ids may be null or duplicated. Every document row gets a result, and duplicate
    items count once. Other columns are ignored. If the benchmark is empty, all rows are clean.
    """
    best = min_by(struct("item_id", "tiles"), struct(-col("coverage"), "item_id"))
    match_summary = (
        _find_matches(documents, benchmark, min_match, threshold)
        .groupBy("row_key")
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            best.alias("best"),
        )
    )
    return (
        documents.select(col("doc_id").cast("long"), row_key())
        .join(match_summary, "row_key", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            zeroifnull("coverage").alias("coverage"),
            "best.tiles",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return drop_rows_by_key(
        documents, _find_matches(documents, benchmark, min_match, threshold)
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Return one row per document-item pair whose coverage meets the threshold."""
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a tile needs a word, and the threshold must be above 0 and at most 1"
        )
    spark = documents.sparkSession
    with ScratchSpace(spark, "decontamination") as scratch:
        items = scratch.table(_hash_benchmark_items(benchmark, size), "items")
        seeds = items.select(
            "item", "n_words", posexplode("seeds").alias("place", "seed")
        )
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(seeds))
        excerpts = documents.select(
            row_key(), sanitized_text().alias("text")
        ).mapInArrow(
            lambda batches: _extract_candidate_excerpts(batches, bloom.value, size),
            "row_key long, seeds array<long>, doc_words binary, doc_places binary",
        )
        excerpts = scratch.table(excerpts.dropDuplicates(["row_key"]), "excerpts")

        doc_seeds = excerpts.select(
            "row_key", explode(array_distinct("seeds")).alias("seed")
        )
        join_seeds = scratch.table(_select_join_seeds(seeds, size, threshold), "seeds")
        candidate_pairs = (
            lookup_join(doc_seeds, join_seeds, ["seed"])
            .where(isnotnull("item"))
            .groupBy("row_key", "item", "n_words", "stock_words")
            .count()
            .where(
                (col("stock_words") + size * col("count")) / col("n_words") >= threshold
            )
        )
        candidate_pairs = scratch.table(
            candidate_pairs.select("row_key", "item"), "pairs"
        )
        tiled_pairs = (
            lookup_join(
                candidate_pairs, items.select("item", "item_id", "item_words"), ["item"]
            )
            .join(excerpts.drop("seeds"), "row_key")
            .mapInArrow(
                partial(_tile_batches, size=size), from_arrow_schema(_MATCH_SCHEMA)
            )
        )
        return materialize(
            tiled_pairs.where(col("coverage") >= threshold), "contamination"
        )


def _hash_benchmark_items(benchmark: DataFrame, size: int) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            words, word_counts = hash_words(batch["text"])
            seeds, seed_counts = hash_ngrams(words, word_counts, size)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "n_words": word_counts,
                    "item_words": pack_binary(words, word_counts),
                    "seeds": to_list_array(seeds.view(np.int64), seed_counts),
                }
            )

    return (
        benchmark.select(col("item_id").cast("long"), sanitized_text().alias("text"))
        .mapInArrow(
            hash_batches,
            "item_id long, n_words long, item_words binary, seeds array<long>",
        )
        .withColumn("item", xxhash64("item_id", "item_words"))
        .dropDuplicates(["item"])
    )


def _select_join_seeds(seeds: DataFrame, size: int, threshold: float) -> DataFrame:
    """Select the seeds to use as join keys, excluding frequent seeds where it is safe to do so.

    A phrase shared by many items would pair all of them with every document that contains it. If
    such phrases alone cannot bring an item to the threshold, its other seeds are enough to find it.
    ``stock_words`` counts the item's words that its excluded seeds could cover.
    """
    frequent_seeds = (
        seeds.groupBy("seed").count().where(col("count") > STOCK_PHRASE_USES)
    )
    with_counts = lookup_join(seeds, frequent_seeds, ["seed"])
    covered_positions = collect_list(sequence("place", col("place") + size - 1))
    prunable_items = (
        with_counts.where(isnotnull("count"))
        .groupBy("item", "n_words")
        .agg(F.size(array_distinct(flatten(covered_positions))).alias("stock_words"))
        .where(col("stock_words") / col("n_words") < threshold)
    )
    return (
        with_counts.join(prunable_items, ["item", "n_words"], "left")
        .where(isnull("count") | isnull("stock_words"))
        .select(
            "seed", "item", "n_words", zeroifnull("stock_words").alias("stock_words")
        )
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 16 MiB.

    A seed's low bits select a 64-bit block, and its high bits select three bits within it.
    """
    blocks = np.zeros(
        min(1 << (2 * seeds.count()).bit_length(), _MAX_BLOOM_WORDS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_SHIFTS
    )
    block_index = col("seed").bitwiseAND(len(blocks) - 1).alias("word")
    block_masks = (
        seeds.groupBy(block_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    blocks[block_masks["word"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    blocks = bloom[seeds & (len(bloom) - 1)]
    indices = np.flatnonzero(blocks)
    for shift in _BLOOM_SHIFTS:
        indices = indices[
            (blocks[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def _extract_candidate_excerpts(
    batches: Iterable[pa.RecordBatch], bloom: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matching seeds, words and word positions of documents with Bloom filter hits."""
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        words, word_counts = hash_words(batch["text"])
        seeds, seed_counts = hash_ngrams(words, word_counts, size)
        seeds = seeds.view(np.int64)
        seed_offsets = lengths_to_offsets(seed_counts)
        word_offsets = lengths_to_offsets(word_counts)
        hits = _probe_bloom_filter(seeds, bloom)
        n_hits = np.diff(np.searchsorted(hits, seed_offsets))
        covered = _covered_word_indices(
            hits + np.repeat((word_offsets - seed_offsets)[:-1], n_hits), size
        )
        n_covered = np.diff(np.searchsorted(covered, word_offsets))
        excerpts = {
            "row_key": batch["row_key"],
            "seeds": to_list_array(seeds[hits], n_hits),
            "doc_words": pack_binary(words[covered], n_covered),
            "doc_places": pack_binary(
                covered - np.repeat(word_offsets[:-1], n_covered), n_covered
            ),
        }
        yield pa.record_batch(excerpts).filter(n_hits > 0)


def _covered_word_indices(starts: np.ndarray, size: int) -> np.ndarray:
    return np.unique(starts[:, None] + np.arange(size))


def _tile_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES, "doc_words"):
        yield pa.RecordBatch.from_pylist(
            [_tile_pair(pair, size) for pair in batch.to_pylist()], _MATCH_SCHEMA
        )


def _tile_pair(pair: dict, size: int) -> dict:
    item_words, doc_words = (
        np.frombuffer(pair[key], np.uint64) for key in ("item_words", "doc_words")
    )
    item_seeds, doc_seeds = (
        hash_ngrams(w, np.array([len(w)]), size)[0] for w in (item_words, doc_words)
    )
    covered = _covered_word_indices(
        np.flatnonzero(np.isin(doc_seeds, item_seeds)), size
    )
    positions = np.frombuffer(pair["doc_places"], np.int64)[covered]
    # Insert a non-matching sentinel for each omitted span so that tiles cannot cross it.
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    doc_words, positions = np.insert(doc_words[covered], gaps, 0), np.insert(
        positions, gaps, -1
    )
    tiles = [
        (start, int(positions[doc_start]), length)
        for start, doc_start, length in sorted(
            greedy_string_tiling(item_words.tolist(), doc_words.tolist(), size)
        )
    ]
    return {
        **pair,
        "coverage": sum(tile[2] for tile in tiles) / len(item_words),
        "tiles": tiles,
    }
