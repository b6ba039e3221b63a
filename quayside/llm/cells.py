"""Hierarchical clustering of vectors into overlapping cells, with centroids kept in a DataFrame."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quayside.llm.arrays import pack_binary, unpack_binary
from quayside.llm.columns import salted_left_join, num_splits
from quayside.llm.graph import normalize_rows
from quayside.storage import ScratchSpace

FAN_OUT = 128
SAMPLE_ROWS = 4096

_ASSIGNMENT_BATCH_SIZE = 4096
_KMEANS_ITERATIONS = 8
_FILL_FACTOR = 0.6

# Keep centroids three times the link distance threshold apart, so that a group of near duplicates
# is assigned to a single centroid.
_CENTROID_SEPARATION = 3


def to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a matrix. All vectors must have the same length."""
    vectors = pa.table(rows)["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def assign_overlapping_cells(
    nodes: DataFrame, max_rows: int, overlap: int, cosine: float, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``node`` to up to ``overlap`` nearest clusters in its ``cell``, one row for each.

    Each level runs k-means on a bounded sample of every cell larger than ``max_rows``. Some cells,
    such as those of near duplicates, can remain oversized and must then be compared in parts.
    """
    max_cell_size = nodes.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    if max_cell_size <= max_rows:
        return nodes
    members = nodes.withColumn("closeness", lit(1.0))
    for _ in range(
        math.ceil(
            math.log(max_cell_size * overlap / (max_rows * _FILL_FACTOR), FAN_OUT)
        )
    ):
        members = scratch.table(
            _split_oversized_cells(members, max_rows, overlap, cosine, scratch), "cells"
        )
    return members.drop("closeness")


def _split_oversized_cells(
    members: DataFrame,
    max_rows: int,
    overlap: int,
    cosine: float,
    scratch: ScratchSpace,
) -> DataFrame:
    sizes = (
        members.groupBy("cell")
        .agg(count("*").alias("size"))
        .filter(col("size") > max_rows)
    )
    with_sizes = salted_left_join(members, scratch.table(sizes, "cell-sizes"), ["cell"])
    oversized = with_sizes.filter(isnotnull("size"))
    row_hash = xxhash64("cell", "vector")
    centroids = (
        oversized.filter(pmod(row_hash, "size") < SAMPLE_ROWS)
        .select("cell", "size", "vector", row_hash.alias("draw"))
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _fit_centroids(
                sample, max_rows * _FILL_FACTOR / overlap, cosine
            ),
            "cell long, size long, centres binary",
        )
    )
    num_batches = num_splits("size", _ASSIGNMENT_BATCH_SIZE)
    batched = oversized.select(
        *members.columns, pmod(row_hash, num_batches).alias("batch")
    )
    replicated = centroids.withColumn(
        "batch", explode(sequence(lit(0), num_batches - 1))
    )
    assigned = (
        batched.groupBy("cell", "batch")
        .cogroup(replicated.groupBy("cell", "batch"))
        .applyInArrow(
            lambda rows, model: _assign_nearest_centroids(rows, model, overlap),
            f"{members.drop('closeness').schema.toDDL()}, closeness double, centre long",
        )
        .withColumn("cell", xxhash64("cell", "centre"))
        .select(*members.columns)
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("closeness"), "cell")
    )
    return (
        assigned.union(with_sizes.filter(isnull("size")).select(*members.columns))
        .withColumn("rank", rank)
        .filter(col("rank") <= overlap)
        .drop("rank")
    )


def _fit_centroids(
    sample: pa.Table, rows_per_centroid: float, cosine: float
) -> pa.Table:
    """Run spherical k-means, dropping any centroid that is too close to an earlier one."""
    vectors = normalize_rows(to_vector_matrix(sample.sort_by("draw")))
    centroids = vectors[
        : min(FAN_OUT, math.ceil(sample["size"][0].as_py() / rows_per_centroid))
    ]
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            np.argmax(vectors @ centroids.T, axis=1)
            == np.arange(len(centroids))[:, None]
        )
        centroids = normalize_rows(membership @ vectors + 1e-6 * centroids)
        too_close = 1 - centroids @ centroids.T <= _CENTROID_SEPARATION**2 * (
            1 - cosine
        )
        centroids = centroids[~np.tril(too_close, -1).any(axis=1)]
    packed = pack_binary(centroids.ravel(), [centroids.size])
    return sample.select(["cell", "size"])[:1].append_column("centres", packed)


def _assign_nearest_centroids(
    rows: pa.Table, model: pa.Table, overlap: int
) -> pa.Table:
    vectors = normalize_rows(to_vector_matrix(rows))
    similarity = (
        vectors
        @ unpack_binary(model["centres"], np.float64)[0].reshape(-1, vectors.shape[1]).T
    )
    nearest = np.argsort(-similarity, axis=1)[:, :overlap]
    return (
        rows.drop_columns(["closeness", "batch"])
        .take(np.repeat(np.arange(len(rows)), nearest.shape[1]))
        .append_column(
            "closeness", [np.take_along_axis(similarity, nearest, axis=1).ravel()]
        )
        .append_column("centre", [nearest.ravel()])
    )
