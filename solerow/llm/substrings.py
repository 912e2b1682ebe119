"""Remove all long duplicate substrings from a corpus using distributed suffix arrays.

A global suffix array is unnecessary as long as identical windows are co-located in one block:

1. Key runs of windows by their anchor, and drop runs whose anchor is unique.
2. Group a rare anchor's runs with those of the first text containing it, so a duplicated passage
   is shuffled as a single segment. Each frequent anchor gets its own group.
3. Deduplicate identical segments, keeping a count, and build a suffix array per block of complete
   groups. The longest common prefix (LCP) array identifies byte-exact duplicate windows.
4. Salt groups that are too large for a block into slices. To find duplicates across slices, recurse
   on each slice's distinct windows with longer anchors. The final pass uses entire windows as
   anchors, so all copies deduplicate to a single row.

Hashes are used only for partitioning and deduplication; an anchor match alone never flags a window.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import blake2b
from itertools import chain, groupby
from operator import itemgetter
from struct import unpack

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from solerow.llm.anchors import find_anchor_runs
from solerow.llm.corpus import ROW_KEY, compress_texts, select_keyed_texts
from solerow.llm.joins import detect_hot_keys, salted_lookup_join
from solerow.llm.suffix_array import find_duplicate_windows
from solerow.llm.tasks import Rows, chunks, map_rows
from solerow.session import get_shuffle_partitions
from solerow.sources.workspace import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

MAX_GROUP_BYTES = 1 << 20
BLOCK_BYTES = 1 << 17
# Fractions of the maximum group size. RARE_FRACTION is small because many rare anchors are grouped
# under the same region.
RARE_FRACTION = 1 / 64
SLICE_FRACTION = 1 / 4
REGION_WINDOWS = 8192


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    max_group_bytes: int = MAX_GROUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Returns, per row, ``doc_id``, ``n_bytes``, ``removed`` (maximal ranges, as ``start`` and
    exclusive ``end`` UTF-8 byte offsets) and ``kept`` (the remaining bytes, which may split a
    multi-byte character). All occurrences are removed, including the first. Occurrences may overlap
    or be in the same document, but never cross document boundaries.

    A null text is treated as empty, and texts shorter than ``length`` are unchanged. Each row is a
    separate document even if its id is null or duplicated, so identical rows count as duplicates.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_texts(docs, id_col, text_col)
    strings = texts.selectExpr(
        *ROW_KEY,
        "1 AS copies",
        "binary(text) AS text",
        "CAST(NULL AS ARRAY<INT>) AS pending",
    )
    gram_sizes = sorted({min(32, -(-length // 4)), length - length // 8, length})
    repeated_ranges = (
        _find_repeated_ranges(strings, length, gram_sizes, max_group_bytes)
        .groupBy(*ROW_KEY)
        .agg(flatten(collect_set("bounds")).alias("bounds"))
    )
    return map_rows(
        compress_texts(texts)
        .join(repeated_ranges, ROW_KEY, "left")
        .select("doc_id", "packed", "bounds"),
        _remove_ranges,
        "doc_id LONG, n_bytes LONG, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY",
    )


def _find_repeated_ranges(
    strings: DataFrame, length: int, gram_sizes: Sequence[int], max_group_bytes: int
) -> DataFrame:
    """Return row keys with their repeated byte ranges, flattened into ``bounds`` (start, end, ...).

    Only windows within a string's ``pending`` bounds are searched; null means all windows.
    """
    gram, *remaining_sizes = gram_sizes
    runs = _find_shared_runs(
        strings, length, gram, max_group_bytes, can_slice=bool(remaining_sizes)
    )
    segments, metrics = materialize_with_metrics(
        _build_segments(strings, runs, length),
        n_all=count("*"),
        n_sliced=count_if("is_sliced"),
    )
    deduped_segments = (
        segments.groupBy("group", "is_sliced", *ROW_KEY, "text")
        .agg(F.sum("copies").alias("copies"))
        .repartition(get_shuffle_partitions(strings.sparkSession), "group")
    )
    block_results = map_rows(
        deduped_segments.sortWithinPartitions("group", *ROW_KEY),
        partial(_search_blocks, length),
        "id LONG, tag LONG, bounds ARRAY<INT>, copies LONG, text BINARY, pending ARRAY<INT>",
    )
    ranges = block_results.select(*ROW_KEY, "bounds")
    if metrics["n_sliced"]:
        block_results = materialize(block_results)
        pending_segments = block_results.filter("size(pending) > 0").drop("bounds")
        cross_slice_ranges = _find_repeated_ranges(
            pending_segments, length, remaining_sizes, max_group_bytes
        )
        ranges = block_results.select(*ROW_KEY, "bounds").unionByName(
            cross_slice_ranges
        )
    segment_offsets = segments.select(*ROW_KEY, "owner_id", "owner_tag", "offset")
    joined = salted_lookup_join(
        segment_offsets,
        ranges.filter("size(bounds) > 0"),
        ROW_KEY,
        ["owner_id"],
        metrics["n_all"],
    )
    return joined.selectExpr(
        "owner_id AS id",
        "owner_tag AS tag",
        "transform(bounds, at -> at + offset) AS bounds",
    )


def _find_shared_runs(
    strings: DataFrame, length: int, gram: int, max_group_bytes: int, can_slice: bool
) -> DataFrame:
    """Return runs with a non-unique anchor, along with their ``group`` and its number of ``slices``."""
    runs_by_region = map_rows(
        strings,
        partial(_find_runs_by_region, length, gram),
        "id LONG, tag LONG, anchor ARRAY<LONG>, start ARRAY<INT>, size ARRAY<INT>, seen ARRAY<INT>",
    )
    runs, n_runs = materialize_and_count(
        runs_by_region.select(
            *ROW_KEY, inline(arrays_zip("anchor", "start", "size", "seen"))
        )
    )
    anchor_aggs = {
        "occurrences": F.sum("seen"),
        "n_bytes": F.sum(col("size") + length - 1),
        "first_region": F.min(xxhash64(*ROW_KEY, expr(f"start DIV {REGION_WINDOWS}"))),
    }
    load_factor = col("n_bytes") / max_group_bytes
    group = when(load_factor <= RARE_FRACTION, col("first_region")).otherwise(
        col("anchor")
    )
    n_slices = when(
        (load_factor > 1) & lit(can_slice), ceil(load_factor / SLICE_FRACTION)
    ).otherwise(1)
    return (
        detect_hot_keys(runs, ["anchor"], n_runs)
        .attach_all(runs, anchor_aggs, spread_by=["id"])
        .filter("occurrences > 1")
        .select(
            *ROW_KEY, "start", "size", group.alias("group"), n_slices.alias("slices")
        )
    )


def _build_segments(strings: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Merge adjacent runs in the same group into byte segments, keyed by a 128-bit content hash."""
    fields = ["start", "size", "group", "slices"]
    sorted_runs = sort_array(collect_set(struct(fields)))
    runs_by_string = runs.groupBy(ROW_KEY).agg(sorted_runs.alias("runs"))
    owners = compress_texts(strings.drop("pending")).join(runs_by_string, ROW_KEY)
    return map_rows(
        owners.select(
            *ROW_KEY, "copies", "packed", *[f"runs.{field}" for field in fields]
        ),
        partial(_extract_segments, length),
        "owner_id LONG, owner_tag LONG, offset INT, "
        "group LONG, is_sliced BOOLEAN, id LONG, tag LONG, copies LONG, text BINARY",
    )


def _find_runs_by_region(length: int, gram: int, strings: Rows) -> Rows:
    for *key, copies, text, pending in strings:
        for start, stop in _bounds_to_ranges(pending or [0, len(text) - length + 1]):
            for offset in range(start, stop, REGION_WINDOWS):
                region = text[offset : min(offset + REGION_WINDOWS, stop) + length - 1]
                anchors, starts, sizes, occurrences = find_anchor_runs(
                    region, length, gram
                )
                capped_counts = np.minimum(occurrences * copies, 2)
                yield *key, anchors, *np.array(
                    [starts + offset, sizes, capped_counts], np.int32
                )


def _extract_segments(length: int, owners: Rows) -> Rows:
    decompressor = zstandard.ZstdDecompressor()
    for owner_id, owner_tag, copies, compressed, *runs in owners:
        merged = []
        for start, size, group, n_slices in zip(*runs):
            if merged and merged[-1][1:] == [start, group, 1]:
                merged[-1][1] += size
            else:
                merged.append([start, start + size, group, n_slices])
        text = decompressor.decompress(compressed)
        for start, stop, group, n_slices in merged:
            segment = text[start : stop + length - 1]
            key = unpack("<2q", blake2b(segment, digest_size=16).digest())
            salted_group = group ^ (key[0] % n_slices)
            yield owner_id, owner_tag, start, salted_group, n_slices > 1, *key, copies, segment


def _search_blocks(length: int, stretches: Rows) -> Rows:
    groups = (list(rows) for _, rows in groupby(stretches, key=itemgetter(0)))
    for chunk in chunks(
        groups, lambda rows: sum(len(text) for *_, text, _ in rows), BLOCK_BYTES
    ):
        block = list(chain.from_iterable(chunk))
        *_, texts, counts = zip(*block)
        for segment, windows in zip(
            block, find_duplicate_windows(texts, counts, length)
        ):
            _, is_sliced, *key, text, copies = segment
            bounds = _mask_to_bounds(windows.is_repeated)
            bounds[1::2] += length - 1
            pending_fields = (
                (text, _mask_to_bounds(windows.is_first)) if is_sliced else (None, None)
            )
            yield *key, bounds, copies, *pending_fields


def _mask_to_bounds(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).astype(np.int32)


def _bounds_to_ranges(bounds: Sequence[int]) -> list[tuple[int, int]]:
    return list(zip(bounds[::2], bounds[1::2]))


def _remove_ranges(documents: Rows) -> Rows:
    decompressor = zstandard.ZstdDecompressor()
    for doc_id, compressed, bounds in documents:
        text, removed = decompressor.decompress(compressed), []
        for start, end in sorted(_bounds_to_ranges(bounds or [])):
            if removed and start <= removed[-1][1]:
                removed[-1] = removed[-1][0], max(end, removed[-1][1])
            else:
                removed.append((start, end))
        retained_bounds = [0, *chain.from_iterable(removed), len(text)]
        retained_bytes = b"".join(
            text[start:end] for start, end in _bounds_to_ranges(retained_bounds)
        )
        yield doc_id, len(text), removed, retained_bytes
