"""Test token files and packed sequences against direct tokenization of the full texts."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quayside.llm.packing import pack_sequences
from quayside.llm.shards import read_manifest
from quayside.llm.token_files import TokenFile, read_token_files, write_token_files
from quayside.llm.tokenizing import TextEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_df_with_extra_columns,
    edge_case_documents,
    random_text,
    token_ids,
    tokenizer_file,
)

ROWS = [
    (doc_id, random_text(doc_id, 7 * doc_id)) for doc_id in range(40)
] + edge_case_documents()
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1c\x85\u0301Σa.,", "'s", "<|endoftext|>"]
)


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    path = tokenizer_file(name)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"), np.dtype("<u2"))

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts: list[str]) -> None:
        ((_, ids, lengths),) = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert actual == [token_ids(text, 0, path)[:-1] for text in texts]

    assert_matches_tokenizer()


def test_token_files_round_trip_all_documents_in_id_order(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    options = {"sequence_length": 64, "rows_per_batch": 4}
    write_token_files(
        make_df_with_extra_columns(spark, ROWS),
        str(tmp_path),
        tokenizer_file(),
        2,
        **options,
    )
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "shard-000000-lost.arrows").write_bytes(b"half a file")

    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert read_manifest(spark, str(tmp_path)).count() > 1
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in rows],
        [(n, token_ids(t, 2)) for n, t in ROWS],
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.n_tokens for row in rows] == [len(row.ids) // 4 for row in rows]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_token_file_supports_zero_copy_random_access(spark, tmp_path):
    text = random_text(1, 100)
    options = {"sequence_length": 16, "rows_per_batch": 3, "pad_id": 9}
    docs_df = make_df_with_extra_columns(spark, [(1, text)])
    write_token_files(docs_df, str(tmp_path), tokenizer_file(), 70_000, **options)
    expected = token_ids(text, 70_000)
    padding = -len(expected) % 16

    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(
        f"{tmp_path}/{read_manifest(spark, str(tmp_path)).first().file}"
    )
    rows = [token_file[i] for i in reversed(range(len(token_file)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(ids.flags.owndata for ids, _ in rows)
    assert np.concatenate([ids for ids, _ in rows]).tolist() == expected + [9] * padding
    masks = [flag for _, mask in rows for flag in mask.to_pylist()]
    assert masks == [True] * len(expected) + [False] * padding


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_token_files(
        make_df_with_extra_columns(spark, []), str(tmp_path), tokenizer_file(), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_df_with_extra_columns(spark, []), str(tmp_path), tokenizer_file(), 2
        )


@pytest.mark.parametrize("length", [7, 2048, 10**6])
def test_packing_assigns_each_token_to_one_piece_and_fills_all_but_last_sequence(
    spark, length
):
    packed_df = pack_sequences(
        make_df_with_extra_columns(spark, ROWS), tokenizer_file(), 1, length=length
    )
    sequences = packed_df.orderBy("sequence_id").collect()
    documents = []
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.ids), 0
        for piece in sequence.pieces:
            if piece.start == 0:
                documents.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.doc_tokens) == documents[-1][:2]
            assert (piece.offset, piece.start) == (offset, len(documents[-1][2]))
            offset += piece.length
            documents[-1][2].extend(ids[piece.offset : offset])
        assert offset == sequence.n_tokens

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence.n_tokens == length for sequence in sequences[:-1])
    assert_same_rows(
        documents, [(n, len(token_ids(t, 1)), token_ids(t, 1)) for n, t in ROWS]
    )


@pytest.mark.parametrize(
    ("documents", "expected"),
    [(0, []), (3, [[1, 1, 1, 5, 5, 5, 5, 5]]), (4, [[1, 1, 1, 1]])],
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, documents, expected
):
    empty_docs_df = make_df_with_extra_columns(
        spark, [(doc_id, "") for doc_id in range(documents)]
    )
    packed_df = pack_sequences(empty_docs_df, tokenizer_file(), 1, length=8, pad_id=5)
    assert [unpack_token_ids(row.ids) for row in packed_df.collect()] == expected
