"""Assign equal byte strings the same routing key at a fraction of the cost of hashing each one.

A window's anchor is the minimum hash of its n-grams, a minimizer as defined by Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison" (2004). Equal windows have
equal anchors, and adjacent windows usually share an anchor.
"""

from collections.abc import Callable

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15


def find_anchor_runs(
    data: bytes, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive ``window_size``-byte windows that share an anchor.

    Returns each run's anchor, start offset and window count, and the number of occurrences of the
    anchor's n-gram in ``data``. ``data`` must contain at least one full window.
    """
    byte_values = np.frombuffer(data, np.uint8).astype(np.uint64)
    hashes = _rolling_reduce(byte_values, ngram_size, _combine_hashes) * np.uint64(
        HASH_BASE
    )
    minimizers = _rolling_reduce(
        hashes,
        window_size - ngram_size + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    bounds = np.flatnonzero(
        np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    )
    anchors = minimizers[bounds[:-1]]
    candidates = np.sort(hashes[hashes <= anchors.max()])
    counts = candidates.searchsorted(anchors, "right") - candidates.searchsorted(
        anchors, "left"
    )
    return anchors.view(np.int64), bounds[:-1], bounds[1:] - bounds[:-1], counts


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(HASH_BASE, covered, 2**64)) + right
