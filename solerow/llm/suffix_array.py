"""Build suffix arrays with two-stage sorting, for a single block of bytes within a task.

The algorithm follows Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix
Arrays" (1999). Suffixes are sorted by their first ``depth`` bytes only, which is enough to find
duplicates of that length and bounds the cost of long repeats.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ALPHABET_SIZE = 256
COMPARISON_CHUNK_SIZE = 1 << 19


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data`` in sorted suffix order.

    Within each first-byte bucket, S-type suffixes (those smaller than their successor) come last.
    Only these are comparison-sorted; a single scan over the buckets then induces the L-type order.
    """
    suffix_array = np.empty(len(data), np.intp)
    if len(data):
        is_s_type = _s_type_mask(data)
        bucket_ends = np.cumsum(np.bincount(data, minlength=ALPHABET_SIZE))
        _sort_directly(
            suffix_array, data, np.flatnonzero(is_s_type), bucket_ends, depth
        )
        _induced_sort(suffix_array, data, ~is_s_type, bucket_ends)
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth``."""
    prefixes = _prefix_view(data, depth)
    lcp = np.zeros(len(suffix_array), np.intp)
    step = max(COMPARISON_CHUNK_SIZE // depth, 1)
    for start in range(1, len(suffix_array), step):
        rows = prefixes[suffix_array[start - 1 : start + step]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + step] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return np.minimum(
        lcp, len(data) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    )


class WindowFlags(NamedTuple):
    """Boolean flags for the window starting at each byte offset of a string."""

    is_repeated: np.ndarray
    is_first: np.ndarray


def find_duplicate_windows(
    strings: Sequence[bytes], copies: Sequence[int], length: int
) -> list[WindowFlags]:
    """Flag duplicate ``length``-byte windows and the first occurrence of each distinct window.

    Each string is weighted by its count in ``copies``. Windows never cross string boundaries.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = [len(string) for string in strings]
    # Pad the data so that truncated suffixes do not sort among windows ending in zero bytes.
    padded = np.append(data, np.full(length, ALPHABET_SIZE - 1, np.uint8))
    suffix_array = build_suffix_array(padded, length)
    ranks = np.empty(len(padded), np.intp)
    ranks[suffix_array] = np.cumsum(
        build_lcp_array(padded, suffix_array, length) < length
    )
    ranks = ranks[: len(data)]
    offsets = np.arange(len(data))
    ends = np.cumsum(sizes)
    is_full_window = np.repeat(ends, sizes) - offsets >= length
    occurrences = np.bincount(ranks, weights=np.repeat(copies, sizes) * is_full_window)
    first_offsets = np.full(len(occurrences), len(data))
    np.minimum.at(first_offsets, ranks[is_full_window], offsets[is_full_window])
    masks = is_full_window & (occurrences[ranks] > 1), first_offsets[ranks] == offsets
    return list(map(WindowFlags, *(np.split(mask, ends[:-1]) for mask in masks)))


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row i is the first ``depth`` bytes of suffix i, zero-padded."""
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those starting in a run of equal bytes followed by a greater byte."""
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_directly(
    suffix_array: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    bucket_ends: np.ndarray,
    depth: int,
) -> None:
    prefixes = _prefix_view(data, depth)
    counts = np.bincount(data[starts], minlength=ALPHABET_SIZE)
    starts = starts[np.argsort(data[starts], kind="stable")]
    stops = np.cumsum(counts)
    for byte in np.flatnonzero(counts):
        bucket = starts[stops[byte] - counts[byte] : stops[byte]]
        end = bucket_ends[byte]
        keys = prefixes[bucket].view(f"V{depth}").ravel()
        suffix_array[end - len(bucket) : end] = bucket[np.argsort(keys, kind="stable")]


def _induced_sort(
    suffix_array: np.ndarray,
    data: np.ndarray,
    is_l_type: np.ndarray,
    bucket_ends: np.ndarray,
) -> None:
    """Scan the suffixes in order, appending each L-type predecessor to its first-byte bucket."""
    bucket_starts = np.append(0, bucket_ends[:-1])
    next_free = bucket_starts.copy()

    def insert_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[is_l_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=ALPHABET_SIZE)
        np.add(next_free, counts, out=next_free)
        suffix_array[
            (next_free - np.cumsum(counts))[data[predecessors]]
            + np.arange(len(predecessors))
        ] = predecessors

    insert_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_ends > bucket_starts):
        cursor = bucket_starts[byte]
        while cursor < (filled_end := next_free[byte]):
            insert_predecessors(suffix_array[cursor:filled_end])
            cursor = filled_end
        insert_predecessors(suffix_array[cursor : bucket_ends[byte]])
