"""Read and write token IDs as fixed-length sequences in Arrow IPC stream files.

The documents in a file are concatenated and split into rows. ``input_ids`` and ``attention_mask``
are fixed-size lists, so a memory-mapped file gives zero-copy access to any sequence. Only the last
row of a file is padded. ``doc_ids`` and ``doc_ends`` hold the IDs and end offsets of the documents
that end in each row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull

from quayside.llm.arrays import to_list_array, pack_binary
from quayside.llm.shards import (
    create_shard,
    new_shard_name,
    open_shard,
    read_manifest,
    repartition_by_shard,
    write_manifest,
)
from quayside.llm.tokenizing import DocumentEncoder, EncodedBatch, prepare_for_encoding


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sequence_length: int = 2048,
    rows_per_batch: int = 256,
    pad_id: int = 0,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token IDs in ascending ``doc_id`` order.

    The texts are range-partitioned by ``doc_id`` in one shuffle, and each task streams its
    partition to one file, so the session's advisory partition size controls the file size. Token
    IDs are stored in 16 bits if the vocabulary fits, otherwise in 32.

    Null and empty texts encode to just ``end_id``, and long texts span multiple rows. Null document
    IDs sort first. Rows with the same ID are all written, in an order determined by their text.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    if sequence_length < 1 or rows_per_batch < 1:
        raise ValueError("sequence_length and rows_per_batch must be positive")
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)
    pack = partial(
        _pack_sequences, length=sequence_length, rows=rows_per_batch, pad_id=pad_id
    )
    sorted_documents = (
        prepare_for_encoding(documents)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    manifest_entries = sorted_documents.mapInArrow(
        lambda batches: _write_file(pack(encoder.runs(batches)), folder),
        "file string, part long, sequences long, tokens long",
    )
    write_manifest(manifest_entries, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    ``start`` is the document's global token offset, ``n_tokens`` is its token count, and ``ids``
    holds its token IDs as little-endian unsigned 32-bit integers.
    """
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = read_manifest(spark, folder).select(
        "file", zeroifnull(F.sum("tokens").over(preceding_window)).alias("start")
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(f"{folder}/{entry['file']}", entry["start"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_by_shard(files).mapInArrow(read_partition, schema)


class TokenFile(Sequence):
    """Random access to one token file for data loaders.

    Item ``n`` holds the token IDs (a NumPy array) and attention mask (an Arrow array) of row ``n``.
    Both are views of the memory-mapped file.
    """

    def __init__(self, path: str) -> None:
        self._batches = list(pa.ipc.open_stream(open_shard(path)))
        self._rows = range(sum(map(len, self._batches)))

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(self._rows[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _pack_sequences(
    runs: Iterable[EncodedBatch], length: int, rows: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into batches of ``rows`` sequences. The last batch may be smaller."""
    tokens_per_batch = length * rows
    token_ids = np.empty(0, np.uint8)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for encoded in runs:
        doc_ends = np.append(doc_ends, len(token_ids) + np.cumsum(encoded.lengths))
        token_ids = np.append(token_ids, encoded.ids)
        doc_ids = pa.concat_arrays([doc_ids, encoded.doc_ids])
        while len(token_ids) >= tokens_per_batch:
            num_docs = np.searchsorted(doc_ends, tokens_per_batch, "right")
            yield _build_record_batch(
                token_ids[:tokens_per_batch],
                doc_ids[:num_docs],
                doc_ends[:num_docs],
                length,
                pad_id,
            )
            token_ids = token_ids[tokens_per_batch:]
            doc_ids = doc_ids[num_docs:]
            doc_ends = doc_ends[num_docs:] - tokens_per_batch
    if len(token_ids):
        yield _build_record_batch(token_ids, doc_ids, doc_ends, length, pad_id)


def _build_record_batch(
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    doc_ends: np.ndarray,
    length: int,
    pad_id: int,
) -> pa.RecordBatch:
    padding = (0, -len(token_ids) % length)
    padded_ids = np.pad(token_ids, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    row_indices, last_token_positions = np.divmod(doc_ends - 1, length)
    ends_per_row = np.bincount(row_indices, minlength=len(padded_ids) // length)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded_ids), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": to_list_array(doc_ids, ends_per_row),
            "doc_ends": to_list_array(
                last_token_positions.astype(np.int32) + 1, ends_per_row
            ),
        }
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = new_shard_name(".arrows")
    num_sequences = 0
    num_tokens = 0
    with create_shard(folder, file_name) as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            num_sequences += len(batch)
            num_tokens += batch["attention_mask"].flatten().true_count
    partition_id = TaskContext.get().partitionId()
    manifest_entry = {
        "file": file_name,
        "part": partition_id,
        "sequences": num_sequences,
        "tokens": num_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_documents(path: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    token_buffer: list[np.ndarray] = []
    with open_shard(path) as file:
        for batch in pa.ipc.open_stream(file):
            num_buffered = sum(map(len, token_buffer))
            token_buffer.append(batch["input_ids"].flatten().to_numpy())
            row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            if not len(row_indices):
                continue
            ends_in_row = batch["doc_ends"].flatten().to_numpy()
            doc_ends = (
                num_buffered
                + row_indices * batch["input_ids"].type.list_size
                + ends_in_row
            )
            lengths = np.diff(doc_ends, prepend=0)
            token_ids = np.concatenate(token_buffer, dtype="<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": token_offset + doc_ends - lengths,
                    "n_tokens": lengths,
                    "ids": pack_binary(token_ids[: doc_ends[-1]], lengths),
                }
            )
            token_buffer, token_offset = [
                token_ids[doc_ends[-1] :]
            ], token_offset + doc_ends[-1]
