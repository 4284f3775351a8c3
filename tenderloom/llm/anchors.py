"""Split byte strings into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (k-mers). See
Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from tenderloom.llm.arrays import get_ragged_indices

_WINDOWS_PER_BLOCK = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Ordered runs of consecutive windows, as byte spans. A segment is `periodic` if its anchor repeats within it."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_at_anchors(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, reach: int
) -> Segments:
    """Assign each `min_bytes` window of each string in a flat buffer to one segment of at most `reach` windows."""
    run_starts, anchors, repeat_positions = _find_anchor_runs(
        np.pad(data, (0, max(0, min_bytes - len(data)))), min_bytes, reach
    )
    window_limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, offsets, window_limits]))
    parent_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    run_lengths = np.where(
        boundaries[:-1] < window_limits[parent_indices], np.diff(boundaries), 0
    )
    ends = boundaries[:-1] + run_lengths
    first_repeat = repeat_positions.searchsorted(boundaries[:-1])
    is_periodic = repeat_positions.searchsorted(ends + reach - 1) > first_repeat

    # Only periodic text has runs longer than `reach`. Splitting at multiples of the period gives identical segments.
    periods = np.append(np.diff(repeat_positions), [reach, reach])[first_repeat].clip(
        max=reach
    )
    strides = np.where(run_lengths > reach, reach // periods * periods, reach)
    run_indices, segment_indices = get_ragged_indices(-(-run_lengths // strides))
    starts = boundaries[run_indices] + segment_indices * strides[run_indices]
    ends = np.minimum(starts + strides[run_indices], ends[run_indices]) - 1 + min_bytes
    segment_anchors = anchors[run_starts.searchsorted(starts, "right") - 1].view(
        np.int64
    )
    return Segments(
        parent_indices[run_indices],
        starts,
        ends,
        segment_anchors,
        is_periodic[run_indices],
    )


def _find_anchor_runs(
    data: np.ndarray, min_bytes: int, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start window and anchor of each run, and the positions of anchors that repeat within `reach`.

    A window's anchor is the minimum rolling hash of its `reach` k-mers.
    """
    kmer_length = min_bytes - reach + 1
    powers, inverse_powers = _compute_hash_powers(
        _WINDOWS_PER_BLOCK + 2 * min_bytes + 1
    )
    run_starts, anchors, repeat_positions = [], [], []
    num_windows = len(data) - min_bytes + 1
    for start in range(0, len(data) - kmer_length + 1, _WINDOWS_PER_BLOCK):
        block = data[start : start + _WINDOWS_PER_BLOCK + min_bytes]
        prefix_sums = np.cumulative_sum(
            block * powers[: len(block)], include_initial=True
        )
        hashes = (
            prefix_sums[kmer_length:] - prefix_sums[:-kmer_length]
        ) * inverse_powers[: len(prefix_sums) - kmer_length]
        minimizers = np.append(hashes, np.full(reach, 2**64 - 1, np.uint64))
        width = 1
        while width < reach:
            step = min(width, reach - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        num_positions = min(_WINDOWS_PER_BLOCK, len(hashes))
        change_indices = 1 + np.flatnonzero(
            minimizers[1 : num_positions + 1] != minimizers[:num_positions]
        )
        change_indices = np.append(0, change_indices) if start == 0 else change_indices
        change_indices = change_indices[start + change_indices < num_windows]
        run_starts.append(start + change_indices)
        anchors.append(minimizers[change_indices])
        repeat_positions.append(
            start
            + np.flatnonzero(
                hashes[:num_positions] == minimizers[1 : num_positions + 1]
            )
        )
    return (
        np.concatenate(run_starts),
        np.concatenate(anchors),
        np.concatenate(repeat_positions),
    )


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `count` powers of the hash base (from exponent 2) and of its inverse (from exponent 1), modulo 2^64."""
    inverse = pow(_HASH_BASE, -1, 2**64)
    return (
        np.full(count + 1, _HASH_BASE, np.uint64).cumprod()[1:],
        np.full(count, inverse, np.uint64).cumprod(),
    )
