"""Suffix sorting for a single block using prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class SuffixOrder(NamedTuple):
    """Suffix positions sorted by their first `depth` symbols, and each position's dense rank."""

    depth: int
    order: np.ndarray
    ranks: np.ndarray


def iter_prefix_doubling_orders(
    symbols: np.ndarray, depth: int = 1
) -> Iterator[SuffixOrder]:
    """Yield sort orders of the cyclic suffixes, doubling the compared prefix length each time.

    The first `depth` symbols of a suffix must fit in a 64-bit integer.
    """
    position_bits = len(symbols).bit_length()
    positions = np.arange(len(symbols))
    keys = symbols.astype(np.int64)
    for offset in range(1, depth):
        keys = keys << 8 * symbols.itemsize | np.roll(symbols, -offset)
    while True:
        if int(keys.max()).bit_length() + position_bits < 64:
            # Packing the position into the sort key is several times faster than `argsort`.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & (1 << position_bits) - 1
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        ranks = np.zeros_like(keys)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        yield SuffixOrder(depth, order, ranks)
        keys = ranks << position_bits | np.roll(ranks, -depth)
        depth *= 2
