"""Hilbert curve indexing, in which consecutive indices map to adjacent points in space."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2**bits``, using at most 63 bits in total.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    if points.shape[1] * bits > 63:
        raise ValueError(
            f"{points.shape[1]} coordinates of {bits} bits do not fit in a key."
        )
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each index bit is the parity of the bits read so far.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
