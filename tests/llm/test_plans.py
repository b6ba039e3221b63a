"""Test the plans and pipeline on sample tables, and the pipeline stages on edge cases."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, length, lit

import corpus_pipeline
from quayside.llm import __main__ as command_line
from quayside.llm import plans
from quayside.plans.catalog import expected_sql
from quayside.storage import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import test_repeats, test_toxicity
from tests.llm.corpus import (
    make_df_with_extra_columns,
    replace_random_words,
    edge_case_documents,
    random_text,
    token_ids,
)
from tests.samples import make_df


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "plan", [plans.archived_pages, plans.similar_documents, plans.similar_embeddings]
)
def test_plan_matches_expected_sql(spark, data_root, plan):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(plan(spark, data_dir), expected_sql(plan), data_dir)


def test_tokenized_documents_have_expected_offsets_and_checksums(
    spark, data_dir, documents
):
    expected, start = [], 0
    for doc_id, text in documents:
        ids = token_ids(text, 2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(plans.tokenized_documents(spark, data_dir).collect(), expected)


def test_packed_piece_checksums_match_token_ids(spark, data_dir, documents):
    ids = {doc_id: token_ids(text, 1) for doc_id, text in documents}
    pieces = plans.packed_pieces(spark, data_dir).collect()
    assert all(
        p.ids_crc32 == checksum(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_repeated_passages_match_brute_force(spark, data_dir, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in test_repeats.brute_force(documents, 200)
    ]
    assert_same_rows(plans.repeated_passages(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.96), ("sf0.1", 0.99)])
def test_toxicity_meets_accuracy_threshold_on_held_out_labels(
    spark, data_root, scale, accuracy
):
    data_dir = str(data_root / scale)
    held_out_df = plans.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(plans.read_input(spark, data_dir, "labels"), "doc_id")
    assert (
        labeled_df.agg(
            avg((labeled_df.predicted == labeled_df.toxic).cast("int"))
        ).first()[0]
        >= accuracy
    )


def test_documents_quoting_benchmark_items_are_flagged_as_contaminated(
    spark, data_dir, documents
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    flagged = (
        plans.contaminated_documents(spark, data_dir).filter("contaminated").collect()
    )
    assert expected_ids and expected_ids <= {row.doc_id for row in flagged}
    assert len(flagged) < len(documents) / 10


def test_pseudonymization_uses_configured_key_and_only_changes_documents_with_pii(
    spark, data_dir, documents, set_conf
):
    first = sorted(plans.pseudonymized_documents(spark, data_dir).collect())
    set_conf(plans.SECRET_CONFIG_KEY, "made up for the test")
    second = sorted(plans.pseudonymized_documents(spark, data_dir).collect())
    distinct_counts = [
        len({text, a.text, b.text}) for (_, text), a, b in zip(documents, first, second)
    ]
    assert 3 in distinct_counts and distinct_counts == [
        3 if row.n_replaced else 1 for row in first
    ]


def test_plan_runs_from_command_line(spark, data_dir, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["tokenized_documents", data_dir, "--output", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(documents)


def test_pipeline_retains_most_but_not_all_sample_documents(spark, data_dir, documents):
    retained_count = (
        corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().count()
    )
    assert 0.6 * len(documents) < retained_count < 0.95 * len(documents)


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_affects_only_expected_rows_and_preserves_schema(
    spark, tmp_path, empty
):
    # The card number is synthetic test data.
    item = random_text(500, 30)
    card = "4111111111111111"
    rows = [
        (doc_id, test_toxicity.make_text(doc_id)) for doc_id in range(120)
    ] + edge_case_documents()
    rows += [
        (200, replace_random_words(rows[119][1], 0, 1)),
        (201, f"{random_text(501, 90)} {item}"),
        (202, card),
    ]
    labels_df = make_df(
        spark, test_toxicity.LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(120)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = make_df(spark, "item_id long, text string", [(0, item)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = make_df_with_extra_columns(spark, [] if empty else rows)
    docs_df = docs_df.withColumns(
        {"n_chars": lit(-1), "lang": lit(None).cast("string")}
    )
    affected_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        affected_df = docs_df.select("doc_id", "text").exceptAll(
            output_df.select("doc_id", "text")
        )
        affected_ids.append({row.doc_id for row in affected_df.collect()})
        docs_df = output_df
    pieces_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))

    duplicate_ids = {200, 904, 908, None, 2**63 - 1}
    assert affected_ids == (
        [set()] * 4 if empty else [set(range(0, 120, 4)), duplicate_ids, {201}, {202}]
    )
    assert docs_df.filter(length("text") != col("n_chars")).isEmpty()
    assert pieces_df.filter("start = 0").count() == docs_df.count()
