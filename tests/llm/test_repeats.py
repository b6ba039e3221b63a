"""Test suffix arrays against a naive sort, and substring deduplication against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import repeats
from quayside.llm.anchors import find_anchor_runs
from quayside.llm.repeats import remove_repeats
from quayside.llm.suffixes import sort_suffixes, suffix_array
from quayside.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_df_with_extra_columns,
    replace_random_words,
    edge_case_documents,
    random_text,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b" ", b"ab ", b"\0", b"\xc3\xa8"]), max_size=80
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        deduped = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped)
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    results = remove_repeats(
        make_df_with_extra_columns(spark, rows), length=length
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
        for r in results
    ]
    assert_same_rows(actual, brute_force(rows, length))


def shared_passage_documents() -> list[tuple]:
    base = random_text(1, 900)
    passage = random_text(2, 45)
    rng = Random(0)
    texts = [replace_random_words(base, seed, 12) for seed in range(8)]
    for seed in range(10, 60):
        excerpt = passage[rng.randrange(40) : len(passage) - rng.randrange(40)]
        texts.append(random_text(seed, 40) + excerpt + random_text(-seed, 3))
    texts += [
        f"{random_text(3, 50)}|{random_text(4, 20)}|{random_text(3, 50)}",
        "ab" * 101,
        "中文字" * 900,
    ]
    return [*enumerate(texts), *edge_case_documents()]


@settings(max_examples=300, deadline=None)
@given(
    REPETITIVE_CHUNKS.map(b"".join).filter(bool)
    | st.binary(min_size=1)
    | st.just(b"ab" * 200)
)
def test_suffix_array_matches_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    assert sort_suffixes(data).tolist() == suffix_array(data).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_duplicate_windows_share_an_anchor_counted_at_least_twice(texts, length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    anchor_counts = Counter()
    anchors_by_window = {}
    positions = []
    for text_idx, start, count, anchor, recurs in zip(
        *find_anchor_runs(data, sizes, length, 7)
    ):
        anchor_counts[anchor] += 1 + recurs
        for offset in range(start, start + count):
            anchors_by_window.setdefault(
                texts[text_idx][offset : offset + length], []
            ).append(anchor)
            positions.append((text_idx, offset))
    assert positions == [
        (n, offset)
        for n, size in enumerate(sizes)
        for offset in range(size - length + 1)
    ]
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] > 1
        for anchors in anchors_by_window.values()
        if anchors[1:]
    )


@pytest.mark.parametrize("length", [200, 23])
def test_removes_exactly_the_repeated_bytes(spark, length):
    assert_matches_brute_force(spark, shared_passage_documents(), length)


def test_finds_all_repeats_with_salted_anchors_and_small_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RUNS_PER_SALT", 1)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1)
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    assert_matches_brute_force(spark, shared_passage_documents(), 200)


def test_repeat_must_reach_min_length_within_one_document(spark):
    rows = [
        (1, "<abcde>"),
        (2, "[abcde]"),
        (3, "(vwxy)"),
        (4, "{vwxy}"),
        (5, "12"),
        (6, "345"),
    ]
    result_df = remove_repeats(
        make_df_with_extra_columns(spark, [*rows, (7, "12345")]).coalesce(1), length=5
    )
    expected = [b"<>", b"[]", b"(vwxy)", b"{vwxy}", b"12", b"345", b"12345"]
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df_with_extra_columns(spark, [])).collect() == []
