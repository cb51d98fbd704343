"""Exact Jaccard similarity and connected components for the sets in a single tile."""

import numpy as np

from fareword.llm.kernels.ragged import Ragged

# Maximum number of set elements encoded as dense matrix columns at a time.
_COLUMNS_PER_BLOCK = 2048


def jaccard_matrix(
    sets: Ragged, n_left: int, right_start: int, set_sizes: np.ndarray | None = None
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between ``sets[:n_left]`` and ``sets[right_start:]``.

    If ``set_sizes`` gives the full sizes, elements that occur in only one set may be omitted.
    """
    set_sizes = sets.lengths if set_sizes is None else set_sizes
    order = np.argsort(sets.values)
    is_first = np.diff(sets.values[order], prepend=sets.values[order[:1]] ^ 1) != 0
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row_idx = sets.row_numbers()[order[is_shared]]
    col_idx = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((n_left, len(sets) - right_start))
    n_columns = col_idx.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMNS_PER_BLOCK):
        block = slice(*np.searchsorted(col_idx, [start, start + _COLUMNS_PER_BLOCK]))
        membership = np.zeros(
            (len(sets), min(_COLUMNS_PER_BLOCK, n_columns - start)), np.float32
        )
        membership[row_idx[block], col_idx[block] - start] = 1
        intersection += membership[:n_left] @ membership[right_start:].T
    np.fill_diagonal(intersection[right_start:], set_sizes[right_start:])
    return intersection / (
        set_sizes[:n_left, None] + set_sizes[right_start:] - intersection
    )


def label_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex in ``range(size)`` with the smallest vertex in its connected component."""
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root
