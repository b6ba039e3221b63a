"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenizes the texts and stores runs of token ids with their partition-local offsets.
Prefix sums over the partition totals convert these to global offsets. The second pass splits the
runs at every multiple of the sequence length. Only windows that cross a run boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quayside.llm.arrays import to_list_array, lengths_to_offsets, pack_binary
from quayside.llm.tokenizing import DocumentEncoder, EncodedBatch, prepare_for_encoding
from quayside.operators.skew import broadcast_if_small
from quayside.storage import materialize

ID_BYTES = 4

# By default a Parquet page holds at least 100 rows, which here would be tens of megabytes.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_RUN_SCHEMA = "part long, offset long, tokens long, doc_ids array<long>, lengths array<long>, ids binary"
_WINDOW_SCHEMA = (
    "sequence_id long, offset long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``length`` tokens.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (little-endian uint32) and ``pieces``. Each piece
    describes a document segment: its ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens`` and the segment's ``offset`` in the sequence. Only the last sequence
    can be short. It is padded with ``pad_id``, unless its length is a power of two.

    Documents are concatenated in input partition order. A null or empty text yields only
    ``end_id``, and a long text spans multiple sequences. Every row is packed, including rows with
    null or duplicate ids. Other columns are ignored, and empty input returns no sequences.
    """
    if length < 1:
        raise ValueError("length must be positive")
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)
    encoded = prepare_for_encoding(documents).mapInArrow(
        lambda batches: _runs_to_batches(encoder.runs(batches)), _RUN_SCHEMA
    )
    runs = _with_global_offsets(
        materialize(encoded, "token-runs", **_SMALL_PAGE_OPTIONS)
    )

    split_runs = partial(_split_into_windows, length=length, dtype=encoder.dtype)
    full_windows = runs.mapInArrow(
        partial(split_runs, whole=True), _WINDOW_SCHEMA
    ).select("sequence_id", lit(length).cast("long").alias("n_tokens"), "ids", "pieces")
    fragments = runs.mapInArrow(partial(split_runs, whole=False), _WINDOW_SCHEMA)
    return full_windows.unionByName(_merge_and_pad_fragments(fragments, length, pad_id))


def _runs_to_batches(runs: Iterable[EncodedBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, lengths, ids in runs:
        yield pa.record_batch(
            {
                "part": [partition_id],
                "offset": [offset],
                "tokens": [len(ids)],
                "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
                "lengths": to_list_array(lengths, [len(lengths)]),
                "ids": pack_binary(ids, [len(ids)]),
            }
        )
        offset += len(ids)


def _with_global_offsets(runs: DataFrame) -> DataFrame:
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy("part").agg(F.sum("tokens").alias("total"))
    offsets = totals.select(
        "part", zeroifnull(F.sum("total").over(preceding)).alias("before")
    )
    return runs.join(broadcast_if_small(offsets), "part").select(
        (col("before") + col("offset")).alias("offset"), "doc_ids", "lengths", "ids"
    )


def _split_into_windows(
    batches: Iterable[pa.RecordBatch], length: int, dtype: np.dtype, whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each run's full windows if ``whole``, otherwise its leading and trailing fragments."""
    for batch in batches:
        for offset, doc_ids, lengths, ids in zip(*batch.columns):
            ids = np.frombuffer(ids.as_buffer(), dtype)
            run = EncodedBatch(doc_ids.values, lengths.values.to_numpy(), ids)
            head = min(-offset.as_py() % length, len(ids))
            tail = len(ids) - (len(ids) - head) % length
            for start, end in (
                [(head, tail)] if whole else [(0, head), (tail, len(ids))]
            ):
                if start < end:
                    yield _build_window_batch(run, offset.as_py(), start, end, length)


def _build_window_batch(
    run: EncodedBatch, offset: int, start: int, end: int, length: int
) -> pa.RecordBatch:
    """Build the windows for tokens ``[start, end)`` of a run located at the global ``offset``."""
    window_bounds = np.append(np.arange(start, end, length), end)
    doc_starts = lengths_to_offsets(run.lengths)
    piece_bounds = np.union1d(
        window_bounds, doc_starts[(doc_starts > start) & (doc_starts < end)]
    )
    doc_indices = np.searchsorted(doc_starts, piece_bounds[:-1], "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": run.doc_ids.take(doc_indices),
            "start": piece_bounds[:-1] - doc_starts[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": run.lengths[doc_indices],
            "offset": (offset + piece_bounds[:-1]) % length,
        }
    )
    sequence_ids, sequence_offsets = np.divmod(offset + window_bounds[:-1], length)
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "ids": pack_binary(
                run.ids[start:end].astype("<u4"), np.diff(window_bounds)
            ),
            "pieces": to_list_array(
                pieces.to_struct_array(),
                np.diff(np.searchsorted(piece_bounds, window_bounds)),
            ),
        }
    )


def _merge_and_pad_fragments(
    fragments: DataFrame, length: int, pad_id: int
) -> DataFrame:
    """Merge each window's fragments, padding a short window unless its length is a power of two."""
    sorted_fragments = sort_array(collect_list(struct("offset", "ids", "pieces")))
    merged = (
        fragments.groupBy("sequence_id")
        .agg(sorted_fragments.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            flatten("parts.pieces").alias("pieces"),
        )
        .withColumn("n_tokens", (octet_length("ids") / ID_BYTES).cast("long"))
    )
    padded = rpad("ids", length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    is_power_of_two = bit_count("n_tokens") == 1
    return merged.withColumn("ids", when(is_power_of_two, col("ids")).otherwise(padded))
