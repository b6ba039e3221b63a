"""Fingerprint each sliding window of a text with a content-defined anchor.

The anchor is the minimum hash of the n-grams in the window (Schleimer et al., "Winnowing", 2003).
Identical windows share an anchor, as do long runs of adjacent windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
)

_WINDOW_BATCH_SIZE = 2**14


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor; ``recurs`` marks runs that may have duplicates."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, sizes: np.ndarray, length: int, max_windows: int
) -> AnchorRuns:
    """Group the ``length``-byte windows of concatenated texts into runs of up to ``max_windows``."""
    change_positions, anchors, tie_positions = _find_anchor_changes(data, length)
    offsets = lengths_to_offsets(sizes)
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_positions, offsets, stops]))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_ids]

    run_counts = -(-np.diff(boundaries) // max_windows) * in_bounds
    starts = (
        np.repeat(boundaries[:-1], run_counts)
        + expand_ranges(0, run_counts) * max_windows
    )
    ends = np.minimum(starts + max_windows, np.repeat(boundaries[1:], run_counts))
    text_ids = np.repeat(text_ids, run_counts)
    return AnchorRuns(
        text_ids,
        starts - offsets[text_ids],
        ends - starts,
        anchors[np.searchsorted(change_positions, starts, "right") - 1].view(np.int64),
        np.searchsorted(tie_positions, ends)
        > np.searchsorted(tie_positions, starts, "right"),
    )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor change positions, the new anchors, and positions where the anchor hash recurs."""
    batch_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        overlap = min(start, 1)
        chunk = data[start - overlap : start + _WINDOW_BATCH_SIZE + length - 1]
        min_hashes, last_hashes = _min_and_last_gram_hashes(chunk, length)
        changed = run_start_mask(min_hashes)[overlap:]
        tied = (min_hashes == last_hashes)[overlap:] & ~changed
        change_positions = np.flatnonzero(changed)
        batch_results.append(
            (
                start + change_positions,
                min_hashes[overlap + change_positions],
                start + np.flatnonzero(tied),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*batch_results))


def _min_and_last_gram_hashes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and last n-gram hash of each window, both computed by doubling."""
    gram_size = 1 << max(length.bit_length() - 2, 0)
    span = min(gram_size, 8)
    gram_hashes = mix64(
        sliding_uint64(data)[: len(data) - span + 1] & LOW_BYTE_MASKS[span]
    )
    while span < gram_size:
        gram_hashes = (
            gram_hashes[:-span] * (GOLDEN_RATIO_64 + np.uint64(span))
            + gram_hashes[span:]
        )
        span *= 2
    min_hashes = gram_hashes
    span = 1
    grams_per_window = length - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes, gram_hashes[grams_per_window - 1 :]
