"""Vectorized union-find over the edges within a single task."""

import numpy as np


def union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]``; ``root`` maps each node to its set's minimum."""
    root = root.copy()
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
