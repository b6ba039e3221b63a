"""Suffix array construction by linear-time grouping, and detection of duplicate substrings.

The construction follows Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction" (2016). Where possible it runs on words instead of bytes, which shrinks the input
sixfold, and then derives the order of all byte suffixes as in Boucher et al., "Prefix-free
parsing" (2019).
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    byte_lengths,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary,
    expand_ranges,
)

# Whitespace delimits words, as does every eighth non-ASCII byte value, for scripts without spaces.
_IS_WORD_DELIMITER = np.array(
    [code <= 0x20 or code >= 0x80 and code % 8 == 0 for code in range(256)]
)

_MAX_TAIL_BYTES_PER_BYTE = 32
_WINDOW_BATCH_SIZE = 4096


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of an integer sequence, in lexicographic order."""
    group_starts, previous_smaller = _group_by_lyndon_prefix(symbols)
    order = [0] * len(symbols)
    next_slot = list(range(len(symbols)))
    # A suffix is its Lyndon prefix followed by a smaller suffix, which sorts before it. Scan the
    # sorted suffixes, starting with the empty one, and append each suffix whose Lyndon prefix ends
    # just before the current suffix to its group.
    for suffix in chain([len(symbols)], order):
        position = suffix - 1
        while (start := group_starts[position]) >= 0:
            order[next_slot[start]] = position
            next_slot[start] += 1
            group_starts[position] = -1
            position = previous_smaller[position]
    return np.array(order, np.int64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array, with the same result as :func:`sort_suffixes`.

    Word suffixes are prefix-free, so each suffix sorts by the remainder of its first word and then
    by the sequence of words after it. Falls back to sorting bytes directly if words are very long.
    """
    word_lengths = np.diff(
        np.flatnonzero(_IS_WORD_DELIMITER[data[:-1]]), prepend=-1, append=len(data) - 1
    )
    words = pack_binary(data, word_lengths).dictionary_encode()
    vocab_lengths = byte_lengths(words.dictionary)
    if vocab_lengths @ vocab_lengths >= 2 * _MAX_TAIL_BYTES_PER_BYTE * len(data):
        return sort_suffixes(data)

    tails = [
        word[offset:]
        for word in words.dictionary.to_pylist()
        for offset in range(len(word))
    ]
    tail_ranks = pc.rank(
        pa.array(tails, pa.large_binary()), tiebreaker="dense"
    ).to_numpy()
    tail_offsets = lengths_to_offsets(vocab_lengths)[words.indices.to_numpy()]
    word_ranks = np.zeros(len(word_lengths) + 1, np.uint64)
    word_ranks[sort_suffixes(tail_ranks[tail_offsets])] = np.arange(
        1, len(word_lengths) + 1
    )
    sort_keys = tail_ranks[expand_ranges(tail_offsets, word_lengths)] << np.uint64(32)
    return np.argsort(sort_keys | word_ranks[1:][lengths_to_row_indices(word_lengths)])


def equals_previous_substring(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the ``length`` bytes at each ``starts[i]`` equal those at ``starts[i - 1]``."""
    is_equal = np.ones(len(starts), bool)
    if length >= 8:
        trailing_bytes = sliding_uint64(data)[starts + length - 8]
        np.equal(trailing_bytes[1:], trailing_bytes[:-1], out=is_equal[1:])
    is_equal[:1] = False
    windows = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=(1,))
    candidates = np.flatnonzero(is_equal)
    for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
        indices = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        is_equal[indices] = windows[starts[indices]] == windows[starts[indices - 1]]
    return is_equal


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group offset in the suffix array and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    Each member extends the prefix of its previous smaller suffix, which moves to a new group at the
    upper end of its old one. Suffixes that were extended more often move to higher groups.
    """
    size = len(symbols)
    _, codes, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    starts = lengths_to_offsets(counts)
    # The trailing sentinel represents both position -1 and the empty suffix at the end.
    group_starts = [*starts[codes].tolist(), -1]
    previous_smaller = [-1] * size
    group_sizes = [0] * size
    members = [None] * size
    by_symbol = np.argsort(codes, kind="stable").tolist()
    for start, count in zip(starts.tolist(), counts.tolist()):
        group_sizes[start], members[start] = count, by_symbol[start : start + count]

    for start in range(size - 1, -1, -1):
        if not (candidates := members.pop()):
            continue
        extension_counts = {}
        for position in candidates:
            if group_starts[position] == start:
                smaller = position - 1
                while group_starts[smaller] >= start:
                    smaller = previous_smaller[smaller]
                previous_smaller[position] = smaller
                extension_counts[smaller] = extension_counts.get(smaller, 0) + 1
        extension_counts.pop(-1, None)

        subgroups = {}
        for position, num_extensions in extension_counts.items():
            subgroups.setdefault(
                num_extensions * size + group_starts[position], []
            ).append(position)
        for key in sorted(subgroups, reverse=True):
            old_start, subgroup = key % size, subgroups[key]
            group_sizes[old_start] -= len(subgroup)
            new_start = old_start + group_sizes[old_start]
            group_sizes[new_start], members[new_start] = len(subgroup), subgroup
            for position in subgroup:
                group_starts[position] = new_start
    return group_starts, previous_smaller
