"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts.

Every function returns the concatenated hashes of all texts and the number of hashes per text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
    unpack_binary,
)

Hashes = tuple[np.ndarray, np.ndarray]

_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])

# Non-ASCII punctuation in UTF-8, as (lead byte, min second byte, max second byte, byte length).
# Covers Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION = ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3))


def hash_whitespace_tokens(texts: pa.Array) -> Hashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    data, sizes = unpack_binary(pc.ascii_lower(texts))
    return _hash_runs(data, sizes, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_words(texts: pa.Array) -> Hashes:
    """Lowercase the texts, split on whitespace and punctuation and hash each word."""
    data, sizes = unpack_binary(pc.utf8_lower(texts))
    word_mask = _IS_WORD_BYTE[data]
    for lead_byte, low, high, length in _PUNCTUATION:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[(data[starts + 1] >= low) & (data[starts + 1] <= high)]
        word_mask[starts[:, None] + np.arange(length)] = False
    return _hash_runs(data, sizes, word_mask)


def hash_ngrams(
    word_hashes: np.ndarray, counts: np.ndarray, size: int, *, short: bool = False
) -> Hashes:
    """Hash each ``size``-word n-gram. With ``short``, a shorter non-empty text yields one n-gram."""
    starts = lengths_to_offsets(counts + size - 1)
    padded = np.zeros(starts[-1] + size - 1, np.uint64)
    padded[expand_ranges(starts[:-1], counts)] = word_hashes
    hashes = padded[: starts[-1]].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    ngram_counts = np.maximum(counts - size + 1, np.minimum(counts, int(short)))
    return mix64(hashes[expand_ranges(starts[:-1], ngram_counts)]), ngram_counts


def distinct(hashes: np.ndarray, counts: np.ndarray) -> Hashes:
    """Return each text's distinct hashes in ascending order. Sorts ``hashes`` in place."""
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_run_start)
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _hash_runs(data: np.ndarray, sizes: np.ndarray, word_mask: np.ndarray) -> Hashes:
    """Hash each run of word bytes within a text, eight bytes at a time."""
    offsets = lengths_to_offsets(sizes)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    tail_offsets = 8 * expand_ranges(1, tail_counts)
    tail_chunks = chunks[
        np.repeat(starts[long_word_indices], tail_counts) + tail_offsets
    ]
    tail_chunks &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_word_indices], tail_counts) - tail_offsets, 8)
    ]
    tail_chunks += tail_offsets.view(np.uint64) * GOLDEN_RATIO_64
    hashes[long_word_indices] += np.add.reduceat(
        mix64(tail_chunks), lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))
