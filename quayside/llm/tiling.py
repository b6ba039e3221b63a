"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common runs of unmarked tokens, down to length ``min_match``.

    Tiles never overlap and may appear in a different order in each sequence. Ties in length are
    broken by the earliest position in the pattern, then in the text.
    """
    pattern_tokens = _MarkedTokens(pattern)
    text_tokens = _MarkedTokens(text)

    def has_no_match(length: int) -> bool:
        return {h for _, h in pattern_tokens.windows(length)}.isdisjoint(
            h for _, h in text_tokens.windows(length)
        )

    tiles, length = [], min(len(pattern), len(text)) + 1
    while num_matching_lengths := bisect_left(
        range(min_match, length), True, key=has_no_match
    ):
        length = min_match + num_matching_lengths - 1
        starts_by_hash = defaultdict(deque)
        for start, window_hash in text_tokens.windows(length):
            starts_by_hash[window_hash].append(start)
        for start, window_hash in list(pattern_tokens.windows(length)):
            while starts_by_hash[window_hash] and pattern_tokens.is_free(start, length):
                text_start = starts_by_hash[window_hash].popleft()
                if text_tokens.is_free(text_start, length) and (
                    pattern[start : start + length]
                    == text[text_start : text_start + length]
                ):
                    pattern_tokens.mark(start, length)
                    text_tokens.mark(text_start, length)
                    tiles.append(Tile(start, text_start, length))
    return tiles


class _MarkedTokens:
    """Rolling prefix hashes of a token sequence, with a mask of the tokens already tiled."""

    def __init__(self, tokens: Sequence[int]) -> None:
        self._hashes = list(
            accumulate(
                tokens, lambda h, t: (h * _HASH_BASE + t) % _HASH_MODULUS, initial=0
            )
        )
        self._marks = bytearray(len(tokens))

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and hash of every window of ``length`` unmarked tokens."""
        hashes = self._hashes
        base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
        run_length = 0
        for end, is_marked in enumerate(self._marks, 1):
            run_length = 0 if is_marked else run_length + 1
            if run_length >= length:
                yield end - length, (
                    hashes[end] - hashes[end - length] * base_power
                ) % _HASH_MODULUS

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window contains no marked tokens.

        Checking the endpoints is enough: existing tiles are at least as long as the window, so any
        overlapping tile covers one of its ends.
        """
        return not (self._marks[start] or self._marks[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self._marks[start : start + length] = b"\1" * length
