"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array of the whole corpus would not fit in one task, so windows are partitioned to
co-locate identical ones:

1. Assign each window an anchor. Windows whose anchor occurs only once cannot repeat and are pruned.
2. Route each anchor by its ``home``, the lowest segment ID in which it occurs. The anchors of
   near-duplicates resolve to the same text, so adjacent runs of windows are shuffled as one piece.
   Frequent anchors are salted.
3. Combine the pieces of several routes into a shard. Identical windows are adjacent in its suffix
   array.
4. For salted anchors, compare the digests of distinct windows across shards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    isnotnull,
    isnull,
    log2,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.anchors import find_anchor_runs
from quayside.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
    split_batches,
    expand_ranges,
    find_true_runs,
    unpack_binary,
)
from quayside.llm.columns import select_id_and_text, salted_left_join, row_key
from quayside.llm.suffixes import equals_previous_substring, suffix_array
from quayside.storage import ScratchSpace, materialize

SHARD_BYTES = 2**18
RUNS_PER_SALT = 128

_SEGMENT_BITS = 11
_SALTED_SEGMENT_BITS = 13
_POSITION_BITS = 20
_MAX_BATCH_BYTES = 4 * 2**20

_PIECE_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "row_key": pa.int64(),
        "start": pa.int64(),
        "salted": pa.bool_(),
        "data": pa.binary(),
    }
)
_MARK_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "digest": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


class _Occurrence(NamedTuple):
    row_key: int
    start: int
    salted: bool


def remove_repeats(documents: DataFrame, *, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    For each row, returns its ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed ``spans``
    as byte offsets, and the ``kept`` bytes, which may be cut mid-character. All occurrences are
    removed, including those that overlap or are in the same document. Duplicates are detected in
    the original input and never cross document boundaries.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    split across shards. Duplicate rows count as repeats of each other. IDs may be null or
    non-unique; each input row yields one output row. Other columns are ignored, and empty input
    yields no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_id_and_text(documents).select(
        "doc_id", row_key(), col("text").cast("binary")
    )
    with ScratchSpace(documents.sparkSession, "repeats") as scratch:
        routes = scratch.table(
            _route_candidate_runs(texts.drop("doc_id"), length, scratch), "routes"
        )
        marks = (
            texts.drop("doc_id")
            .join(routes, "row_key")
            .mapInArrow(
                partial(_extract_pieces, length=length),
                from_arrow_schema(_PIECE_SCHEMA),
            )
            .repartition("route")
            .sortWithinPartitions("route")
            .mapInArrow(
                partial(_mark_repeats_in_shards, length=length),
                from_arrow_schema(_MARK_SCHEMA),
            )
        )
        spans = materialize(
            _collect_repeated_spans(scratch.table(marks, "marks"), scratch),
            "repeated-spans",
        )
    return texts.join(spans, "row_key", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _route_candidate_runs(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each text's sorted ``runs`` of possibly repeated windows, with their routing keys."""
    runs = texts.mapInArrow(
        partial(_compute_anchor_runs, length=length),
        "row_key long, start long, windows long, anchor long, recurs boolean",
    )
    runs = scratch.table(runs, "runs")
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum(1 + col("recurs").cast("int")).alias("uses"),
            F.min(_segment_id(_SEGMENT_BITS)).alias("home"),
        )
        .where(col("uses") > 1)
    )
    # Round up to a power of two so a passage's anchors share salts and its pieces stay contiguous.
    num_salts = F.pow(2, ceil(log2(ceil(col("uses") / RUNS_PER_SALT)))).cast("long")
    salt = pmod(xxhash64(_segment_id(_SALTED_SEGMENT_BITS)), num_salts)
    routed_run = struct(
        "start",
        "windows",
        xxhash64("home", salt).alias("route"),
        (num_salts > 1).alias("salted"),
    )
    return (
        salted_left_join(
            runs.drop("recurs"),
            scratch.table(repeated_anchors, "anchors"),
            ["anchor"],
            counts="uses",
        )
        .where(isnotnull("home"))
        .groupBy("row_key")
        .agg(sort_array(collect_set(routed_run)).alias("runs"))
    )


def _segment_id(bits: int) -> Column:
    """Return the ID of the segment in which a run starts. IDs within a text are consecutive."""
    return shiftleft("row_key", _POSITION_BITS) + shiftright("start", bits)


def _compute_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        runs = find_anchor_runs(
            *unpack_binary(batch["text"]), length, 2**_SEGMENT_BITS
        )._asdict()
        yield pa.record_batch(
            {"row_key": batch["row_key"].take(runs.pop("text")), **runs}
        )


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same routing key and yield the bytes they cover."""
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        rows = lengths_to_row_indices(batch["runs"].value_lengths().to_numpy())
        fields = batch["runs"].flatten().flatten()
        starts, window_counts, routes, salted = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        ends = starts + window_counts
        is_piece_start = (
            run_start_mask(rows) | run_start_mask(routes) | run_start_mask(salted)
        )
        is_piece_start[1:] |= starts[1:] != ends[:-1]
        columns = (
            values[is_piece_start].tolist() for values in (rows, routes, starts, salted)
        )

        keys = batch["row_key"].to_pylist()
        texts = batch["text"].to_pylist()
        pieces, copy_counts = [], Counter()
        for row, route, start, is_salted, end in zip(
            *columns, ends[np.roll(is_piece_start, -1)].tolist()
        ):
            # Duplicate rows share a key and hence a salt. Two copies suffice to detect the repeat.
            copy_counts[keys[row], start] += 1
            if copy_counts[keys[row], start] <= 2:
                data = texts[row][start : end + length - 1]
                pieces.append((route, keys[row], start, is_salted, data))
        yield _to_record_batch(pieces, _PIECE_SCHEMA)


def _mark_repeats_in_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Group pieces into shards without splitting a route, and mark the repeats in each shard.

    Identical pieces are stored once per shard, with a list of all their occurrences.
    """
    shard = defaultdict(list)
    shard_size = 0
    last_route = None
    for batch in split_batches(batches, _MAX_BATCH_BYTES, "data"):
        for route, *occurrence, data in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if route != last_route and shard_size >= SHARD_BYTES:
                yield _to_record_batch(list(_marks(shard, length)), _MARK_SCHEMA)
                shard, shard_size = defaultdict(list), 0
            shard_size += 1 if data in shard else len(data)
            shard[data].append(_Occurrence(*occurrence))
            last_route = route
    if shard:
        yield _to_record_batch(list(_marks(shard, length)), _MARK_SCHEMA)


def _marks(shard: dict[bytes, list[_Occurrence]], length: int) -> Iterator[tuple]:
    """Yield the spans repeated within a shard, plus digests of windows other shards may contain."""
    data = np.frombuffer(b"".join(shard), np.uint8)
    sizes = np.array([len(piece) for piece in shard])
    offsets = lengths_to_offsets(sizes)[:-1]
    window_counts = sizes - length + 1
    is_window_start, is_repeated, is_first = np.zeros((3, len(data)), bool)
    is_window_start[expand_ranges(offsets, window_counts)] = True
    order = suffix_array(data)
    order = order[is_window_start[order]]
    equals_previous = equals_previous_substring(data, order, length)
    is_repeated[order] = equals_previous | np.roll(equals_previous, -1)
    is_first[order] = ~equals_previous

    for (piece, occurrences), offset, count in zip(
        shard.items(), offsets.tolist(), window_counts.tolist()
    ):
        piece_slice = slice(offset, offset + count)
        run_starts, run_ends = find_true_runs(
            is_repeated[piece_slice] | (len(occurrences) > 1)
        )
        for run_start, run_end in zip(run_starts.tolist(), run_ends.tolist()):
            for key, start, _ in occurrences:
                yield key, start + run_start, start + run_end + length - 1, None
        key, start, is_salted = occurrences[0]
        if is_salted:
            for position in np.flatnonzero(is_first[piece_slice]).tolist():
                digest = xxhash.xxh3_128_digest(piece[position : position + length])
                yield key, start + position, start + position + length, digest


def _collect_repeated_spans(marks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each text's repeated ``spans``, sorted but possibly overlapping."""
    candidates = marks.where(isnotnull("digest"))
    duplicate_digests = candidates.groupBy("digest").count().where(col("count") > 1)
    joined = salted_left_join(
        candidates,
        scratch.table(duplicate_digests, "shared-windows"),
        ["digest"],
        counts="count",
    )
    return (
        marks.where(isnull("digest"))
        .unionByName(joined.where(isnotnull("count")).drop("count"))
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        results = []
        rows = zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["spans"]
        )
        for doc_id, text, raw_spans in rows:
            spans = _merge_spans(raw_spans.values) if raw_spans.is_valid else []
            gaps = zip(
                [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
            )
            results.append(
                (doc_id, len(text), spans, b"".join(text[a:b] for a, b in gaps))
            )
        yield _to_record_batch(results, _RESULT_SCHEMA)


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    starts, ends = (field.to_numpy() for field in spans.flatten())
    max_ends = np.maximum.accumulate(ends)
    is_span_start = np.append(True, starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[is_span_start].tolist(),
            max_ends[np.roll(is_span_start, -1)].tolist(),
        )
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
