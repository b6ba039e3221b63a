"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm import cells
from quayside.llm.embeddings import GraphSettings, near_duplicate_vectors
from quayside.llm.graph import Graph, build_pruned_edges, normalize_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df_with_extra_columns, connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_embedding_rows() -> list[tuple]:
    """Generate random vectors and near duplicates on both sides of the similarity threshold.

    One third of the rows form a single dense cluster.
    """
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(700, 32)))
    near_duplicates = base_vectors[:200] + rng.normal(size=(200, 32)) * 0.033
    dense_cluster = base_vectors[-2] + rng.normal(size=(450, 32)) * 0.022
    vectors = np.concatenate([base_vectors, near_duplicates, dense_cluster]).tolist()
    return [
        (vec_id, vector, int(vec_id % 10 == 9)) for vec_id, vector in enumerate(vectors)
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = connected_components(ids.tolist(), adjacency)
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            component_ids,
            (ids == component_ids).tolist(),
        )
    )


def test_single_shard_finds_all_links(spark):
    rows = make_embedding_rows()
    settings = GraphSettings(shard_rows=2000)
    actual = near_duplicate_vectors(
        make_df_with_extra_columns(spark, rows, EMBEDDING_SCHEMA), settings=settings
    )
    assert_same_rows(actual.collect(), [(*row, 1.0) for row in brute_force(rows)])


@pytest.mark.parametrize("fan_out", [128, 8])
def test_small_shards_maintain_and_report_recall(spark, monkeypatch, fan_out):
    monkeypatch.setattr(cells, "FAN_OUT", fan_out)
    rows = make_embedding_rows()
    settings = GraphSettings(shard_rows=150)
    result = near_duplicate_vectors(
        make_df_with_extra_columns(spark, rows, EMBEDDING_SCHEMA), settings=settings
    )
    actual = result.orderBy("vec_id").toPandas()
    expected_links = np.array([row[1] for row in brute_force(rows)])

    assert (actual.n_links <= expected_links).all()
    recall = actual.n_links.sum() / expected_links.sum()
    assert recall >= 0.98
    assert actual.n_links[expected_links == 1].mean() >= 0.95
    macro_recall = (actual.n_links / expected_links)[expected_links > 0].mean()
    assert actual.audited_recall[0] == pytest.approx(min(recall, macro_recall))


def test_low_recall_index_is_rebuilt_with_more_overlap(spark, caplog, monkeypatch):
    monkeypatch.setattr(cells, "SAMPLE_ROWS", 60)
    settings = GraphSettings(shard_rows=40, overlap=1, min_recall=0.95)
    actual = near_duplicate_vectors(
        make_df_with_extra_columns(
            spark, make_embedding_rows()[:900], EMBEDDING_SCHEMA
        ),
        settings=settings,
    )
    assert "recall is only" in caplog.text
    assert actual.first().audited_recall >= 0.95


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated_rows = [
        (10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, [3.0, 4.0], None),
        (31, [3.0, 4.0], None),
        (32, [3.0, 4.0], 1),
    ]
    isolated_rows += [(33, [3.0, 4.0, 0.0], 0), (34, [-3.0, -4.0], 0)]
    duplicate_rows = [(1, [3.0, 4.0], 0)] * 2 + [
        (None, [3.0, 4.0], 0),
        (2, [3e300, 4e300], 0),
    ]
    duplicate_rows += [(3, [3e-300, 4.1e-300], 0)]

    embeddings = make_df_with_extra_columns(
        spark, isolated_rows + duplicate_rows, EMBEDDING_SCHEMA
    )
    actual = near_duplicate_vectors(embeddings).drop("audited_recall")
    expected = [(n, 0, n, True) for n, *_ in isolated_rows] + [
        (n, 4, 1, n == 1) for n, *_ in duplicate_rows
    ]
    assert_same_rows(actual.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            make_df_with_extra_columns(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )


def test_arc_is_pruned_to_adjacent_edges_and_remains_searchable():
    angles = np.arange(40) * 0.05
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    sources, targets = build_pruned_edges(arc, degree=100, alpha=1.0)
    assert set(np.abs(sources - targets)) == {1}
    graph = Graph(arc, sources, targets)
    nodes = np.arange(len(arc))
    actual = graph.range_search(nodes, graph.medoid(nodes), 0.9, beam=1)
    assert (actual == (arc @ arc.T >= 0.9)).all()
