"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from quayside.llm import jaccard
from quayside.llm.jaccard import drop_near_duplicates, jaccard_components
from quayside.llm.sparse import overlap_counts
from quayside.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_df_with_extra_columns,
    connected_components,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.samples import make_df
from tests.shuffles import get_shuffled_columns


def brute_force(rows: list[tuple], size: int, threshold: str) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, min(len(words), 1)))
        return {tuple(words[start : start + size]) for start in starts}

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= min_similarity * (len(a) + len(b) - overlap)

    min_similarity = Fraction(threshold)
    ids = [row[0] for row in rows]
    shingle_sets = [get_shingles(r[1]) for r in rows]
    adjacency = np.array(
        [[a is not b and is_similar(a, b) for b in shingle_sets] for a in shingle_sets]
    )
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            connected_components(ids, adjacency),
            adjacency.sum(axis=1).tolist(),
        )
    )


def near_duplicate_documents() -> list[tuple]:
    """Generate a large cluster, a chain with dissimilar ends, and texts that share only a header."""
    base_text = random_text(1, 150)
    chain_words = random_text(2, 400).split()
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    texts += [
        f"{random_text(3, 30)} {random_text(seed, seed % 7)}"
        for seed in range(100, 130)
    ]
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.3")])
def test_components_and_link_counts_are_exact(spark, size, threshold):
    rows = near_duplicate_documents()
    actual = jaccard_components(
        make_df_with_extra_columns(spark, rows),
        shingle_words=size,
        threshold=float(threshold),
    )
    assert_same_rows(actual.collect(), brute_force(rows, size, threshold))


def test_cluster_split_across_tiles_counts_each_link_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "STRIP_ROWS", 8)
    monkeypatch.setattr(jaccard, "SLAB_BYTES", 10_000)
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    rows = near_duplicate_documents()
    actual = jaccard_components(make_df_with_extra_columns(spark, rows))
    assert_same_rows(actual.collect(), brute_force(rows, 5, "0.8"))


@pytest.mark.parametrize(("size", "threshold"), [(5, "0.8"), (3, "0.9")])
def test_components_are_unchanged_without_link_counting(
    spark, monkeypatch, size, threshold
):
    monkeypatch.setattr(jaccard, "STRIP_ROWS", 4)
    # Add a second large cluster that shares rare shingles with the first but omits its base text.
    variant_text = replace_random_words(random_text(1, 150), 7, 4)
    rows = near_duplicate_documents() + [
        (1000 + n, replace_random_words(variant_text, 1000 + n, 1 + n % 3))
        for n in range(60)
    ]
    actual = jaccard_components(
        make_df_with_extra_columns(spark, rows),
        shingle_words=size,
        threshold=float(threshold),
        count_links=False,
    )
    assert_same_rows(
        actual.collect(), [row[:3] for row in brute_force(rows, size, threshold)]
    )


def test_deduplication_tile_count_is_linear_in_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "STRIP_ROWS", 10)
    monkeypatch.setattr(jaccard, "_MAX_STRIP_ROWS", 10)
    original_product = jaccard._product
    tile_counts = []

    def product_spy(sets, strips, tiles, bound):
        tile_counts.append(tiles.count())
        return original_product(sets, strips, tiles, bound)

    monkeypatch.setattr(jaccard, "_product", product_spy)
    # Every variant matches the base text, but very few variants match each other.
    base_text = random_text(1, 150)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, 3)) for doc_id in range(1000)
    ] + [(1000, base_text)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_df_with_extra_columns(spark, rows)
        ).collect()
    ] == [0]
    # The 100 strips are compared with the hub and a few strips of unmatched rows.
    # Comparing all pairs of strips would take 5,050 tiles.
    assert sum(tile_counts) <= 400


def test_does_not_shuffle_text_or_leak_catalog_tables(spark, monkeypatch):
    rows = [(doc_id, random_text(doc_id % 3, 20)) for doc_id in range(9)]
    documents = make_df(spark, "doc_id long, text string", rows)
    shuffled_columns = set()
    original_write = type(documents).write

    def write_spy(df):
        shuffled_columns.update(*get_shuffled_columns(df))
        return original_write.fget(df)

    monkeypatch.setattr(type(documents), "write", property(write_spy))
    tables_before = spark.catalog.listTables()
    jaccard_components(documents)
    assert "key" in shuffled_columns and "text" not in shuffled_columns
    assert spark.catalog.listTables() == tables_before


def test_merges_duplicates_across_slabs_including_duplicate_only_slabs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "SLAB_BYTES", 2_000)
    text = random_text(1, 150)
    rows = [(i % 20, text) for i in range(40)] + [(None, text), (None, None), (5, None)]
    rows += [
        (50, replace_random_words(text, 0, 1)),
        (50, random_text(2, 150)),
        (51, ""),
        (52, " "),
        (52, " "),
    ]
    actual = jaccard_components(make_df_with_extra_columns(spark, rows).repartition(5))
    assert_same_rows(actual.collect(), brute_force(rows, 5, "0.8"))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:11]).upper()),
        (3, " ".join(words[2:])),
    ]
    actual = jaccard_components(
        make_df_with_extra_columns(spark, rows), shingle_words=3, threshold=0.9
    )
    assert_same_rows(actual.collect(), [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)])


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    expected = [
        (1, text),
        (5, other_text),
        (7, None),
        (8, None),
        (9, ""),
        (None, random_text(3, 20)),
    ]
    duplicates = [
        (2, text),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        (5, other_text),
        (None, random_text(3, 20)),
    ]
    documents = make_df_with_extra_columns(spark, expected + duplicates)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_df_with_extra_columns(spark, [])).collect() == []


def test_overlap_counts_combines_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    incidence = rng.random((90, 3000)) < np.linspace(0, 1, 3000) ** 3

    def to_sparse_block(rows: np.ndarray) -> tuple:
        return np.nonzero(rows)[1].astype(np.uint64), rows.sum(axis=1)

    left, right = incidence[:40], incidence[40:]
    assert (
        overlap_counts(to_sparse_block(left), to_sparse_block(right))
        == left.astype(int) @ right.T
    ).all()
