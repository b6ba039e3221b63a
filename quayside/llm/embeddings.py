"""Near-duplicate detection for embeddings, using a flat proximity graph with robust pruning.

Each vector is assigned to its nearest few clusters, and each cluster is a shard with its own graph.
A vector's adjacency lists are merged across shards. For each of its vectors, a shard then runs a
range search from its medoid over the merged edges and verifies the matches in double precision.
A cluster too large for one shard is split into parts, and every pair of parts is searched.
Finally, recall is estimated by comparing a sample of the vectors with all others.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    forall,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from quayside.llm.arrays import to_list_array, lengths_to_row_indices
from quayside.llm.cells import to_vector_matrix, assign_overlapping_cells
from quayside.llm.clusters import LINK_SUMMARY_SCHEMA, summarize_links, label_components
from quayside.llm.columns import salted_left_join, num_splits
from quayside.llm.graph import (
    Graph,
    paired_dot_products,
    build_pruned_edges,
    normalize_rows,
)
from quayside.storage import ScratchSpace, materialize

_MAX_ATTEMPTS = 3
_AUDIT_BATCH_SIZE = 1024

# Cross-part searches need a wider beam because the query has no edges into the target part.
_CROSS_PART_BEAM_FACTOR = 8

# The search runs in single precision, so relax the threshold slightly to allow for rounding error.
_SEARCH_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for shard size, shards per vector, graph construction and search.

    ``audit_queries`` limits the sample used to estimate recall. If recall is below ``min_recall``,
    the job is retried with more overlap and a wider beam.
    """

    shard_rows: int = 1024
    overlap: int = 3
    degree: int = 24
    alpha: float = 1.2
    beam: int = 8
    audit_queries: int = 2048
    min_recall: float = 0.9


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    cosine: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows that share a label and have a cosine similarity of at least ``cosine``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns each row's ``vec_id``,
    ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    the row has that id). Pairs below ``cosine`` are never linked, but pairs above it can be missed;
    ``audited_recall`` is the fraction of true links found for a sample of the vectors.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or
    contains a null, NaN or infinity. Vectors of different lengths are not linked. Otherwise,
    identical vectors and duplicate rows are always linked. ``component_id`` is null only if every
    id in the component is null. Other columns are ignored, and empty input produces no rows.
    """
    if not -1 <= cosine <= 1:
        raise ValueError("cosine must be between -1 and 1")
    keyed = _with_cell_and_key(embeddings)
    with ScratchSpace(embeddings.sparkSession, "embeddings") as scratch:
        rows = scratch.table(keyed.select("vec_id", "key"), "rows")
        nodes = scratch.table(_deduplicate_vectors(keyed), "nodes")
        for _ in range(_MAX_ATTEMPTS):
            indexed = _build_graph(
                nodes.drop("key", "lowest_id"), cosine, settings, scratch
            )
            link_summary = scratch.table(
                _search(indexed, cosine, settings.beam), "findings"
            )
            recall = _estimate_recall(
                nodes, link_summary, cosine, settings.audit_queries
            )
            if recall >= settings.min_recall:
                break
            logging.getLogger(__name__).warning(
                "recall is only %.3f with %s", recall, settings
            )
            settings = replace(
                settings, overlap=2 * settings.overlap, beam=4 * settings.beam
            )
        labelled = label_components(
            rows, "vec_id", nodes.drop("vector", "cell"), link_summary, scratch
        )
        result = labelled.select("vec_id", "n_links", "component_id", "kept")
        return materialize(
            result.withColumn("audited_recall", lit(recall)), "vector-components"
        )


def _with_cell_and_key(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``cell`` and, for valid rows, a 128-bit deduplication ``key``."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    hashes = (xxhash64(lit(seed), "label", vector) for seed in range(2))
    return embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        xxhash64("label", size(vector)).alias("cell"),
        when(is_valid, format_string("%016x%016x", *hashes)).alias("key"),
    )


def _deduplicate_vectors(keyed: DataFrame) -> DataFrame:
    return (
        keyed.filter(isnotnull("key"))
        .groupBy("key", "cell")
        .agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("lowest_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_graph(
    nodes: DataFrame, cosine: float, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per node and shard, with its merged ``neighbours`` and all its ``cells``."""
    assigned = assign_overlapping_cells(
        nodes, settings.shard_rows, settings.overlap, cosine, scratch
    )
    parts = assigned.groupBy("cell").agg(
        num_splits(F.count("*"), settings.shard_rows).alias("parts")
    )
    members = salted_left_join(
        assigned, scratch.table(parts, "parts"), ["cell"]
    ).withColumn("part", pmod(xxhash64("vector"), "parts"))
    adjacency = members.groupBy("cell", "part").applyInArrow(
        lambda shard: _build_adjacency_lists(shard, settings.degree, settings.alpha),
        "node long, cell long, neighbours array<long>",
    )
    merged_adjacency = adjacency.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
        collect_list("cell").alias("cells"),
    )
    return members.join(merged_adjacency, "node")


def _build_adjacency_lists(shard: pa.Table, degree: int, alpha: float) -> pa.Table:
    sources, targets = build_pruned_edges(
        normalize_rows(to_vector_matrix(shard)), degree, alpha
    )
    neighbours = to_list_array(
        shard["node"].to_numpy()[targets], np.bincount(sources, minlength=len(shard))
    )
    return shard.select(["node", "cell"]).append_column("neighbours", neighbours)


def _search(indexed: DataFrame, cosine: float, beam: int) -> DataFrame:
    paired = indexed.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    return (
        paired.withColumns(
            {"low": least("part", "other"), "high": greatest("part", "other")}
        )
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda rows: _find_shard_links(rows, cosine, beam), LINK_SUMMARY_SCHEMA
        )
    )


def _find_shard_links(rows: pa.Table, cosine: float, beam: int) -> pa.Table:
    """Find and summarize the links within one part of a cell, or between two parts."""
    rows = rows.sort_by("node")
    nodes = rows["node"].to_numpy()
    vectors = normalize_rows(to_vector_matrix(rows))
    sources, neighbours = _flatten_list_column(rows["neighbours"])
    targets = np.minimum(np.searchsorted(nodes, neighbours), len(nodes) - 1)
    in_shard = nodes[targets] == neighbours
    graph = Graph(vectors.astype(np.float32), sources[in_shard], targets[in_shard])

    left, right = _find_similar_pairs(rows, graph, cosine - _SEARCH_TOLERANCE, beam)
    verified = paired_dot_products(vectors, left, right) >= cosine
    return summarize_links(
        nodes, rows["copies"].to_numpy(), left[verified], right[verified]
    )


def _find_similar_pairs(
    rows: pa.Table, graph: Graph, cosine: float, beam: int
) -> tuple[np.ndarray, ...]:
    """Find candidate pairs by range search, reporting each only in its lowest shared cell."""
    parts = rows["part"].to_numpy()
    row_ids, cells = _flatten_list_column(rows["cells"])
    lower_cells = [
        row_ids[cells == c] for c in np.unique(cells[cells < rows["cell"][0].as_py()])
    ]
    # If most rows share a lower cell, skip them as queries: their mutual links are counted there,
    # and queries from the remaining rows will still find them.
    is_query = np.ones(len(rows), bool)
    largest_overlap = max(lower_cells, key=len, default=[])
    is_query[largest_overlap] = len(largest_overlap) <= len(rows) / 2

    is_match = np.zeros((len(rows), len(rows)), bool)
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    beam *= 1 if low == high else _CROSS_PART_BEAM_FACTOR
    for query_part, target_part in {(low, high), (high, low)}:
        queries = np.flatnonzero(is_query & (parts == query_part))
        members = np.flatnonzero(parts == target_part)
        if len(members):
            is_match[queries] = graph.range_search(
                queries, graph.medoid(members), cosine, beam
            )
    for members in lower_cells:
        is_match[np.ix_(members, members)] = False
    if low != high:
        is_match &= parts[:, None] != parts
    return np.nonzero(np.triu(is_match | is_match.T, 1))


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lists = column.combine_chunks()
    return (
        lengths_to_row_indices(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _estimate_recall(
    nodes: DataFrame, link_summary: DataFrame, cosine: float, max_queries: int
) -> float:
    """Estimate the fraction of true links found, using a sample of at most ``max_queries`` nodes.

    Returns the lower of the micro average (over links) and the macro average (over nodes), so that
    one large group cannot mask missed pairs.
    """
    nodes = nodes.select("key", "node", "cell", "copies", "vector")
    is_sampled = pmod(xxhash64("key"), lit(max(nodes.count(), 1))) < max_queries
    sample = nodes.filter(is_sampled).orderBy("key").limit(max_queries).toArrow()
    sample_bc = nodes.sparkSession.sparkContext.broadcast(sample)
    true_links = nodes.mapInArrow(
        lambda batches: _count_links(batches, sample_bc.value, cosine),
        "node long, links long",
    )
    found_links = link_summary.filter(col("node").isin(sample["node"].to_pylist()))
    actual, expected = (
        dict(df.groupBy("node").sum("links").collect())
        for df in (found_links, true_links)
    )
    if not expected:
        return 1.0
    macro_recall = fmean(
        actual.get(node, 0) / count for node, count in expected.items()
    )
    return min(1.0, macro_recall, sum(actual.values()) / sum(expected.values()))


def _count_links(
    batches: Iterable[pa.RecordBatch], sample: pa.Table, cosine: float
) -> Iterator[pa.RecordBatch]:
    """Count each sampled node's true links by blockwise brute-force comparison within its cell."""
    nodes = sample["node"].to_numpy()
    sampled_cells = sample["cell"].to_numpy()
    link_counts = np.zeros(len(sample), np.int64)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for cell in np.intersect1d(cells, sampled_cells):
            is_query = sampled_cells == cell
            rows = batch.filter(cells == cell)
            vectors = normalize_rows(to_vector_matrix(sample.filter(is_query)))
            for start in range(0, len(rows), _AUDIT_BATCH_SIZE):
                block = rows[start : start + _AUDIT_BATCH_SIZE]
                is_match = vectors @ normalize_rows(to_vector_matrix(block)).T >= cosine
                is_match &= nodes[is_query, None] != block["node"].to_numpy()
                link_counts[is_query] += is_match @ block["copies"].to_numpy()
    yield pa.record_batch({"node": nodes, "links": link_counts}).filter(link_counts > 0)
