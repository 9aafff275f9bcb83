"""Vectorised edit distance checks for many pairs of sequences.

Follows Ukkonen (1985): for each number of edits, track the furthest position in the first sequence reached on every
diagonal. The running time is quadratic in the edit distance rather than in the sequence length.
"""

from itertools import pairwise

import numpy as np

from salesfolio.llm.arrays import run_starts

_CELLS_PER_BATCH = 1 << 18
_UNREACHED = -(1 << 40)


def _common_prefix_length(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths of ``words`` from positions ``left`` and ``right``, up to ``max_lengths``.

    The comparison window grows with each iteration, bounded by the batch size.
    """
    lengths = (words[left] == words[right]).astype(np.int64)
    active, window_size = np.flatnonzero(lengths), 1
    while len(active := active[lengths[active] < max_lengths[active]]):
        window_size = min(4 * window_size, _CELLS_PER_BATCH // len(active) + 1)
        window = lengths[active, None] + np.arange(window_size)
        is_equal = words.take(left[active, None] + window, mode="clip") == words.take(
            right[active, None] + window, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        lengths[active] += np.where(all_equal, window_size, is_equal.argmin(axis=1))
        active = active[all_equal]
    return np.minimum(lengths, max_lengths)


def _within_edit_distance_batch(
    words: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    is_within = np.zeros(len(max_edits), bool)
    active = np.arange(len(max_edits))
    frontier = np.zeros((len(max_edits), 1), np.int64)
    edits = 0
    while len(active):
        starts = offsets[pairs[:, active]]
        left_size, right_size = offsets[pairs[:, active] + 1] - starts
        target_diagonal = right_size - left_size
        remaining_edits = max_edits[active] - edits
        diagonals = np.arange(-edits, edits + 1)
        pair_idx, diag_idx = np.nonzero(
            abs(diagonals - target_diagonal[:, None]) <= remaining_edits[:, None]
        )
        end = np.minimum(
            left_size[pair_idx], right_size[pair_idx] - diagonals[diag_idx]
        )
        pos = np.minimum(frontier[pair_idx, diag_idx], end)
        extendable = np.flatnonzero(
            (pos < end) & (np.minimum(pos, pos + diagonals[diag_idx]) >= 0)
        )
        left, right = starts[:, pair_idx[extendable]] + pos[extendable]
        pos[extendable] += _common_prefix_length(
            words,
            left,
            right + diagonals[diag_idx[extendable]],
            (end - pos)[extendable],
        )
        is_within[
            active[
                pair_idx[
                    (diagonals[diag_idx] == target_diagonal[pair_idx]) & (pos == end)
                ]
            ]
        ] = True

        prev_frontier = np.full((len(active), len(diagonals) + 4), _UNREACHED)
        prev_frontier[pair_idx, diag_idx + 2] = pos
        still_active = ~is_within[active] & (remaining_edits > 0)
        active = active[still_active]
        prev_frontier = prev_frontier[still_active]
        edits = edits + 1
        frontier = np.maximum(
            np.maximum(prev_frontier[:, 1:-1], prev_frontier[:, 2:]) + 1,
            prev_frontier[:, :-2],
        )
    return is_within


def within_edit_distance(
    words: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair of sequences is within its ``max_edits`` insertions, deletions and substitutions.

    Each column of ``pairs`` holds the row indices of two sequences.
    """
    is_within = np.zeros(len(max_edits), bool)
    batch_starts = np.flatnonzero(run_starts(max_edits.cumsum() // _CELLS_PER_BATCH))
    for start, end in pairwise([*batch_starts, len(max_edits)]):
        is_within[start:end] = _within_edit_distance_batch(
            words, offsets, pairs[:, start:end], max_edits[start:end]
        )
    return is_within
