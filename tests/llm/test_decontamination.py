"""Test greedy string tiling and decontamination against brute-force reference implementations."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import decontamination
from quayside.llm.decontamination import drop_contaminated, find_contamination
from quayside.llm.tiling import greedy_string_tiling
from quayside.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_df_with_extra_columns,
    replace_random_words,
    edge_case_documents,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=25)


def reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(pattern_start: int, text_start: int) -> int:
        length = 0
        while (token := pattern[pattern_start + length]) is not None and token == text[
            text_start + length
        ]:
            length += 1
        return length

    starts = [
        (i, j) for i, a in enumerate(pattern) for j, b in enumerate(text) if a == b
    ]
    while (
        length := match_length(
            *(best := max(starts, key=lambda pair: match_length(*pair)))
        )
    ) >= min_match:
        pattern[best[0] : best[0] + length] = text[best[1] : best[1] + length] = [
            None
        ] * length
        tiles.append((*best, length))
    return tiles


def brute_force(documents: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"\w+", (text or "").lower())

    results = []
    for doc_id, text in documents:
        matches, doc_tokens = [], tokenize(text)
        for item_id, item_tokens in (
            (item_id, tokenize(item_text)) for item_id, item_text in set(items)
        ):
            tiles = reference_tiles(item_tokens, doc_tokens, 4)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item_tokens))
                >= 0.5
            ):
                matches.append((-coverage, item_id, sorted(tiles)))
        coverage, item_id, tiles = min(matches, default=(0.0, None, None))
        results.append(
            (doc_id, bool(matches), len(matches), item_id, abs(coverage), tiles)
        )
    return results


def collect_contamination(
    spark, documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    result = find_contamination(
        make_df_with_extra_columns(spark, documents),
        make_df_with_extra_columns(spark, items, ITEM_SCHEMA),
    )
    return [
        (*row[:-1], row.tiles and [tuple(t) for t in row.tiles])
        for row in result.collect()
    ]


@settings(max_examples=400, deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_detects_complete_reordered_and_edited_leaks(
    spark, monkeypatch, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "STOCK_PHRASE_USES", 2)
        monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    boilerplate = "which of the following is true of"
    rng = Random(0)
    items = [(n, f"{boilerplate} {random_text(n, 3 + 4 * n)}") for n in range(8)] + [
        (8, "ha " * 30)
    ]
    leaks = [boilerplate, "ha " * 14, "ha " * 200, f"{items[5][1]} {items[4][1]}"]
    for item_id, item_text in items:
        words = item_text.split()
        chunks = [
            " ".join(words[start : start + 5]) for start in range(0, len(words), 5)
        ]
        leaks += [
            item_text.upper().replace(" ", ",\n“"),
            " … ".join(rng.sample(chunks, len(chunks))),
        ]
        leaks += [
            replace_random_words(item_text, item_id, 3),
            " ".join(words[: len(words) // 2]),
        ]
    documents = [
        (n, f"{random_text(100 + n, 30)} {leak} the end")
        for n, leak in enumerate(leaks)
    ]
    documents += [
        *edge_case_documents(),
        (None, items[3][1]),
        documents[4],
        (4, "clean"),
    ]
    documents += [(999, f"{random_text(999, 20_000)} {items[6][1]}")]
    items += [items[0], (20, None), (21, ""), (22, "one"), (None, random_text(77, 20))]

    expected = brute_force(documents, items)
    assert 20 < sum(row[1] for row in expected) < len(documents) - 15
    assert_same_rows(collect_contamination(spark, documents, items), expected)


def test_swapped_halves_produce_two_tiles(spark):
    actual = collect_contamination(
        spark, [(1, "so e f g h i and a b c d")], [(7, "A b c d. E f g h i j")]
    )
    assert actual == [(1, True, 1, 7, 0.9, [(0, 7, 4), (4, 1, 5)])]


def test_drop_contaminated_preserves_clean_documents_and_schema(spark):
    documents = make_df_with_extra_columns(
        spark,
        [*edge_case_documents(), (909, random_text(1, 20)), (None, random_text(1, 20))],
    )
    decontaminated = drop_contaminated(
        documents,
        make_df_with_extra_columns(spark, [(None, random_text(1, 20))], ITEM_SCHEMA),
    )
    assert decontaminated.dtypes == documents.dtypes
    assert_same_rows(
        decontaminated.select("doc_id", "text").collect(), edge_case_documents()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert collect_contamination(spark, [], [(1, random_text(1, 20))]) == []
    assert collect_contamination(spark, [(1, random_text(1, 20))], []) == [
        (1, False, 0, None, 0.0, None)
    ]
