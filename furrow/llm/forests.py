"""Union-find over the rows of one tile, so each tile emits a spanning forest instead of all matching pairs."""

from __future__ import annotations

import numpy as np


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left[i]`` with ``right[i]`` in place. ``roots`` maps each row to the lowest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
