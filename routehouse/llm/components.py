"""Connected components inside one task; those of the whole corpus are a general operator."""

from __future__ import annotations

import numpy as np

from routehouse.operators.components import connected_components

__all__ = ["connected_components", "local_labels"]


def local_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the given links."""
    labels = np.arange(n)
    while len(left):
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, labels, new)
        new = new[new]
        if np.array_equal(new, labels):
            break
        labels = new
    return labels
