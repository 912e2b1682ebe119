"""Locate and format text spans as arrays of structs, using only Spark built-in functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Offsets are in code points, and the end is exclusive.
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
SCAN_BLOCK = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark may otherwise recompute it in lambdas."""
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum over an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        initial_values = F.slice(scan(totals, lit(0)), 1, size(blocks))
        scanned = zip_with(blocks, initial_values, scan)
        return flatten(transform(scanned, lambda block: F.slice(block, 2, SCAN_BLOCK)))

    return let(let(values, split_into_blocks), scan_blocks)


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``start``, ``end`` and ``value``.

    Offsets are derived from the lengths of the gaps between matches, found by splitting on the regex.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        end_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return when(
            size(values) > 0,
            zip_with(values, prefix_scan(end_deltas, add), _match_struct),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(pattern), 0), add_offsets), array()
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    items = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(items, ",")


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving order."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def _match_struct(value: Column, end: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
