"""Runs of values of different lengths, kept back to back in one array."""

from __future__ import annotations

import numpy as np


def take_runs(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy the runs numbered ``which`` into one array.

    Run ``i`` is ``values[ends[i]:ends[i + 1]]``, so ``ends`` begins with 0. Returns
    the copied values and where each run ends, again beginning with 0.
    """
    first = ends[which]
    sizes = ends[which + 1] - first
    new_ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(new_ends[-1])
    places += np.repeat(first - new_ends[:-1], sizes)
    return values[places], new_ends
