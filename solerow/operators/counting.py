"""Aggregations that count each event or user exactly once."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    count_if,
    date_add,
    flatten,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from solerow.functions.columns import (
    col,
    cols,
    pack,
    sum_type,
    total,
    unique_names,
    unpack,
)
from solerow.layouts import Feed
from solerow.operators.daily import daily_running_totals
from solerow.operators.survivors import keep_first, keep_latest
from solerow.validation import require_columns, require_comparable


def compute_deduplicated_totals(
    df: DataFrame, feed: Feed, group_by: Sequence[str], amount: str
) -> DataFrame:
    """Compute deduplicated totals per group, alongside raw totals that include duplicates.

    An event's first delivery determines its group and amount. Returns ``n_events`` and
    ``amount_total``, plus ``n_deliveries`` and ``raw_amount`` over all deliveries of those events.
    """
    feed.check(df)
    require_comparable(df, group_by=group_by, amount=[amount])
    return (
        df.groupBy(*cols(feed.keys))
        .agg(
            F.min(pack(unique_names(*feed.arrival, *group_by, amount))).alias(
                "__first"
            ),
            count("*").alias("__deliveries"),
            F.sum(col(amount)).alias("__raw_amount"),
        )
        .select(*unpack("__first", [*group_by, amount]), "__deliveries", "__raw_amount")
        .groupBy(*cols(group_by))
        .agg(
            count("*").alias("n_events"),
            total(amount).alias("amount_total"),
            F.sum("__deliveries").alias("n_deliveries"),
            total("__raw_amount").cast(sum_type(df, amount)).alias("raw_amount"),
        )
    )


def compute_totals_by_latest_attribute(
    df: DataFrame,
    feed: Feed,
    amount: str,
    lookup: DataFrame,
    *,
    on: str,
    order_by: Sequence[str],
    attribute: str,
) -> DataFrame:
    """Aggregate a feed's events by an attribute of the latest matching ``lookup`` row.

    Unmatched events get a null attribute. Returns ``n_keys`` (distinct non-null values of
    ``on``), ``n_events`` and ``amount_total``. Both sides are reduced to one row per join key
    before the join, which avoids fan-out and skew.
    """
    feed.check(df)
    require_columns(df, on=[on], amount=[amount])
    require_comparable(lookup, attribute=[attribute])
    attributes = keep_latest(lookup, [on], order_by).select(col(on), col(attribute))
    return (
        keep_first(df, feed.keys, feed.arrival)
        .groupBy(col(on))
        .agg(count("*").alias("__events"), F.sum(col(amount)).alias("__amount"))
        .join(attributes, on, "left")
        .groupBy(col(attribute))
        .agg(
            count(col(on)).alias("n_keys"),
            F.sum("__events").alias("n_events"),
            total("__amount").cast(sum_type(df, amount)).alias("amount_total"),
        )
    )


def count_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute exact distinct counts for every combination of dimensions, counting null as a value.

    ``measures`` maps each output column to the column whose values it counts. ``grouping_id`` has a
    bit set for each rolled-up dimension, with the first dimension as the most significant bit.

    Each value is shuffled once, with the set of cube cells it occurs in, which is no larger than
    the result. Every subtotal it contributes to is derived from that set.
    """
    require_comparable(df, dimensions=dimensions, counted=list(measures.values()))
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}

    def with_subtotals(cell: Column) -> Column:
        def roll_up(mask: int) -> Column:
            fields = [
                when(lit(not mask & bits[n]), cell[n]).alias(n) for n in dimensions
            ]
            return struct(*fields, lit(mask).cast("long").alias("grouping_id"))

        return array(*map(roll_up, range(2 ** len(dimensions))))

    def deduplicate_sorted(sorted_cells: Column) -> Column:
        return F.filter(
            sorted_cells, lambda cell, i: ~cell.eqNullSafe(get(sorted_cells, i - 1))
        )

    # Sort and drop adjacent duplicates, because array_distinct compares all pairs of structs.
    all_cells = sort_array(flatten(transform("__cells", with_subtotals)))
    distinct_cells = flatten(transform(array(all_cells), deduplicate_sorted))
    cell_dfs = [
        df.groupBy(col(source))
        .agg(collect_set(pack(dimensions)).alias("__cells"))
        .select(inline(distinct_cells), lit(name).alias("__counted"))
        for name, source in measures.items()
    ]
    counts = [count_if(F.col("__counted") == name).alias(name) for name in measures]
    return (
        reduce(DataFrame.union, cell_dfs)
        .groupBy(*cols(dimensions), "grouping_id")
        .agg(*counts)
    )


def count_distinct_over_time(
    df: DataFrame, keys: Sequence[str], day: str, window_days: int = 7
) -> DataFrame:
    """Compute exact distinct key counts for every date from the first ``day`` to the last.

    Returns ``n_day``, ``n_window`` (the trailing ``window_days`` days, including the date itself),
    ``n_so_far`` and ``n_new``. A key enters the window on an active day and expires ``window_days``
    later or on its next active day, so the cost does not depend on the window size.
    """
    require_comparable(df, keys=keys, day=[day])
    day_col = col(day)
    key_window = Window.partitionBy(*cols(keys)).orderBy(day_col)
    expiry = least(lead(day_col).over(key_window), date_add(day_col, window_days))
    intervals = (
        df.select(*cols(keys), day_col)
        .distinct()
        .select(
            day_col,
            expiry.alias("__leaves"),
            lag(day_col).over(key_window).isNull().alias("__new"),
        )
        .groupBy(day_col, "__leaves")
        .agg(count("*").alias("__keys"), count_if("__new").alias("__new"))
    )

    def build_delta(
        date: Column, n_day: Column, n_window: Column, n_so_far: Column
    ) -> Column:
        counts = [
            n_day.alias("n_day"),
            n_window.alias("n_window"),
            n_so_far.alias("n_so_far"),
        ]
        return struct(date.alias(day), *counts)

    n_keys = F.col("__keys")
    zero = lit(0).cast("long")
    deltas = array(
        build_delta(day_col, n_keys, n_keys, F.col("__new")),
        build_delta(date_add(day_col, 1), -n_keys, zero, zero),
        build_delta(F.col("__leaves"), zero, -n_keys, zero),
    )
    date_window = Window.orderBy(day_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_active = F.max(when(F.col("n_day") > 0, day_col)).over(full_window)
    n_new = F.col("n_so_far") - lag("n_so_far", default=0).over(date_window)
    return (
        intervals.select(inline(deltas))
        .transform(daily_running_totals, day, ["n_day", "n_window", "n_so_far"])
        .withColumns({"n_new": n_new, "__last_active": last_active})
        .filter(day_col <= F.col("__last_active"))
        .drop("__last_active")
    )
