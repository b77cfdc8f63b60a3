"""Minimal perfect hashing by peeling a random hypergraph (Majewski et al., 1996).

Each key hashes to one cell in each third of a table, and the XOR of the three cells is the key's
index. This maps `n` keys onto `0..n-1` without collisions in three reads, and the keys themselves
are not stored.
"""

from __future__ import annotations

import numpy as np

from tamis.llm.arrays import GOLDEN_RATIO_64, mix64

# Peeling succeeds with high probability at 1.23 or more cells per key.
_CELLS_PER_KEY = 1.25
_MAX_ATTEMPTS = 100


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return one 64-bit hash for each row of 64-bit integers."""
    hashes = np.full(len(keys), (seed + 1) * GOLDEN_RATIO_64 % (1 << 64), np.uint64)
    for column in keys.T:
        hashes = mix64(hashes ^ column.astype(np.uint64))
    return hashes


def compute_cell_indices(keys: np.ndarray, n_cells: int, seed: int) -> np.ndarray:
    """Return the three cell indices of each key."""
    segment_size = n_cells // 3
    hashes = hash_keys(keys, seed)
    cells = [
        segment * segment_size + mix64(hashes + segment) % segment_size
        for segment in range(3)
    ]
    return np.stack(cells, axis=1).astype(np.int64)


def build_table(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a table and seed such that the cells of key `i` XOR to `i`. Keys must be distinct."""
    n_cells = 3 * (int(len(keys) * _CELLS_PER_KEY / 3) + 8)
    for seed in range(_MAX_ATTEMPTS):
        cells = compute_cell_indices(keys, n_cells, seed)
        layers = _peel_hypergraph(cells, n_cells)
        if layers is not None:
            table = np.zeros(n_cells, "<u4")
            for key_indices, assigned_cells in reversed(layers):
                table[assigned_cells] = key_indices ^ np.bitwise_xor.reduce(
                    table[cells[key_indices]], axis=1
                )
            return table, seed
    raise ValueError("The keys are not distinct.")


def _peel_hypergraph(
    cells: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Return layers of key indices and their assigned cells, or None if peeling fails.

    A key's assigned cell is not used by any other key in the same or a later layer.
    """
    layers, remaining = [], np.arange(len(cells))
    while len(remaining):
        is_degree_one = (np.bincount(cells.ravel(), minlength=n_cells) == 1)[cells]
        is_peelable = is_degree_one.any(axis=1)
        if not is_peelable.any():
            return None
        layers.append(
            (
                remaining[is_peelable],
                cells[is_peelable, is_degree_one[is_peelable].argmax(axis=1)],
            )
        )
        remaining = remaining[~is_peelable]
        cells = cells[~is_peelable]
    return layers
