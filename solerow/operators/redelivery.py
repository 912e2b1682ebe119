"""Measure a feed's historical redelivery lag to size streaming deduplication state retention."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from solerow.functions.columns import col, cols, pack, unique_names, unpack
from solerow.functions.times import micros_between
from solerow.layouts import Feed
from solerow.operators.ordered import KeyOrder
from solerow.operators.skew import HotKeys
from solerow.validation import require_comparable

# A quantile's rank error is at most the number of redeliveries divided by this value.
QUANTILE_ACCURACY = 2_000


def compute_lag_quantiles(
    df: DataFrame, feed: Feed, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles of the lag from first delivery to redelivery, in milliseconds.

    Redeliveries are attributed to the first delivery's group. Returns the exact ``n_repeats``, one
    estimate per entry in ``quantiles`` (column name to probability), and the exact ``max_ms``.
    """
    feed.check(df)
    require_comparable(df, group_by=group_by)
    deliveries = df.select(*cols(unique_names(*feed.keys, *feed.arrival, *group_by)))
    lag_micros = micros_between(
        F.col("__first")[feed.received_at], col(feed.received_at)
    )
    lag_ms = call_function("div", lag_micros, lit(1000))
    estimates = percentile_approx(
        "__lag_ms", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        _with_first_delivery(
            deliveries, feed, HotKeys.find(df, feed.keys), carried=group_by
        )
        .filter(_is_repeat(feed))
        .select(*unpack("__first", group_by), lag_ms.alias("__lag_ms"))
        .groupBy(*cols(group_by))
        .agg(
            count("*").alias("n_repeats"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("__lag_ms").alias("max_ms"),
        )
    )


def measure_watermark_coverage(
    df: DataFrame, feed: Feed, event_time: str, delays_in_minutes: Sequence[int]
) -> DataFrame:
    """Count caught duplicates and late events for each candidate watermark ``delay_minutes``.

    ``n_caught`` counts redeliveries that arrived within the delay of their first delivery, and
    ``n_missed`` counts the rest. ``n_late`` counts events the watermark would have dropped because
    they were at least the delay behind the maximum event time received earlier. Event times that
    are null or later than their arrival time are ignored when measuring lateness.
    """
    feed.check(df)
    require_comparable(df, event_time=[event_time])
    n_rows = df.count()
    received_at = col(feed.received_at)
    valid_time = when(col(event_time) <= received_at, col(event_time))
    deliveries = df.select(
        *cols(unique_names(*feed.keys, *feed.arrival)), valid_time.alias("__time")
    )
    deliveries = _with_event_time_lag(deliveries, feed, n_rows)
    deliveries = _with_first_delivery(
        deliveries, feed, HotKeys.find(df, feed.keys, n_rows)
    )
    is_redelivery = _is_repeat(feed)
    lags_df = deliveries.select(
        when(is_redelivery, received_at - F.col("__first")[feed.received_at]).alias(
            "lag"
        ),
        when(~is_redelivery, F.col("__behind")).alias("behind"),
    )

    def aggregate_coverage(minutes: int) -> Column:
        delay = lit(timedelta(minutes=minutes))
        return struct(
            lit(minutes).alias("delay_minutes"),
            count_if(F.col("lag") <= delay).alias("n_caught"),
            count_if(F.col("lag") > delay).alias("n_missed"),
            count_if(F.col("behind") >= delay).alias("n_late"),
        )

    metrics = array(*map(aggregate_coverage, delays_in_minutes))
    return lags_df.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def _with_first_delivery(
    df: DataFrame, feed: Feed, hot_keys: HotKeys, carried: Sequence[str] = ()
) -> DataFrame:
    """Add ``__first``: the arrival and ``carried`` columns of each key's first delivery."""
    first_delivery = F.min(pack(unique_names(*feed.arrival, *carried)))
    return hot_keys.attach(df, "__first", first_delivery, spread_by=[feed.delivery_id])


def _is_repeat(feed: Feed) -> Column:
    return col(feed.delivery_id) != F.col("__first")[feed.delivery_id]


def _with_event_time_lag(df: DataFrame, feed: Feed, n_rows: int) -> DataFrame:
    """Add ``__behind``: the lag of ``__time`` behind the maximum event time received so far.

    The global running maximum is computed within each arrival day and propagated across days with
    one summary row per day. Rows with the same arrival time are ordered by ``__time``, so they are
    never late relative to each other.
    """
    df = df.withColumn("__day", col(feed.received_at).cast("date"))
    order = KeyOrder.fit(
        df, ["__day"], [feed.received_at, "__time", feed.delivery_id], n_rows
    )
    prior_days_window = Window.orderBy("__day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_by_day = (
        df.groupBy("__day")
        .agg(F.max("__time").alias("__newest"))
        .select(
            "__day", F.max("__newest").over(prior_days_window).alias("__newest_before")
        )
    )
    return (
        order.running_max(df, "__newest_today", F.col("__time"))
        .join(broadcast(prior_max_by_day), "__day")
        .withColumn(
            "__behind", greatest("__newest_before", "__newest_today") - F.col("__time")
        )
    )
