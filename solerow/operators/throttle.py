"""Throttle each key to at most one row per cooldown period, measured from the last kept row.

Each kept row determines the next, so a key's kept rows form a dependency chain that window
functions cannot express. A NumPy scan traverses it over sorted Arrow batches in constant memory.

Hot keys are first pruned in parallel to a small candidate set that still contains the full chain.
Time is divided into periods of one cooldown, and a row's phase is its offset within its period. A
key's rows are range-partitioned by phase into bands. Each step of the chain either stays in the
same band or moves to the first row of some band in some period. Each band can therefore traverse
the chains from those first rows independently, dropping unreachable rows and adding their counts
to the preceding candidate.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lag, least, lit, min_by, pmod

from solerow.functions.columns import (
    col,
    cols,
    asc_nulls_last,
    pack,
    ascending_sort_key,
)
from solerow.functions.times import epoch_micros, to_micros
from solerow.operators.ordered import SLICE, KeyOrder
from solerow.validation import require_comparable

BANDS_MERGED_PER_PASS = 16

_TICK = "__tick"
_PHASE = "__phase"
_WEIGHT = "__weight"
_GAP = "__gap"
_SEED = "__seed"

Batches = Iterator[pa.RecordBatch]


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    cooldown: timedelta,
    bands: KeyOrder | None = None,
) -> DataFrame:
    """Keep each key's first row, then each row at least ``cooldown`` after the last kept row.

    Suppressed rows do not extend the cooldown: with a 10-minute cooldown and rows at minutes 0, 6,
    12 and 18, those at 0 and 12 are kept. Adds ``n_suppressed``, the number of rows dropped between
    a kept row and the next. ``id_col`` breaks ties, and rows with a null timestamp are all kept.

    If ``df`` is expensive to compute, pass ``bands`` from running ``fit_bands`` on a cheaper table
    with a similar distribution. This avoids counting and sampling ``df``.
    """
    require_comparable(df, keys=keys, order_by=[time_col, id_col])
    period = _period(cooldown)
    time_micros = epoch_micros(col(time_col))
    rows = df.withColumns({_TICK: time_micros, _WEIGHT: lit(1).cast("long")})
    bands = fit_bands(df, keys, time_col, cooldown) if bands is None else bands
    if bands.hot:
        is_hot = bands.hot.is_hot & F.col(_TICK).isNotNull()
        rows = rows.filter(~is_hot).unionByName(
            _prune_hot_key_rows(rows.filter(is_hot), bands, id_col, period)
        )
    throttled = _scan_chains(rows, keys, id_col, period, restart=lit(0))
    return throttled.select(
        *cols(df.columns), (F.col(_WEIGHT) - 1).alias("n_suppressed")
    )


def fit_bands(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown: timedelta,
    n_rows: int | None = None,
) -> KeyOrder:
    """Eagerly detect hot keys and compute their phase bands. Pass ``n_rows`` to skip the count."""
    phase = pmod(epoch_micros(col(time_col)), lit(_period(cooldown)))
    return KeyOrder.fit(df.withColumn(_PHASE, phase), keys, [_PHASE], n_rows)


def _period(wait: timedelta) -> int:
    if wait <= timedelta(0):
        raise ValueError(f"wait must be positive, got {wait}")
    return to_micros(wait)


def _prune_hot_key_rows(
    rows: DataFrame, bands: KeyOrder, id_col: str, period: int
) -> DataFrame:
    """Reduce hot-key rows to weighted candidates that include every row ``throttle`` will keep."""
    keys = bands.hot.keys
    first_per_timestamp = (
        rows.groupBy(_TICK, *cols(keys))
        .agg(
            min_by(
                pack(rows.drop(_WEIGHT).columns), ascending_sort_key([id_col])
            ).alias("__row"),
            count("*").alias(_WEIGHT),
        )
        .select("__row.*", _WEIGHT)
        .withColumn(_PHASE, pmod(_TICK, lit(period)))
    )
    candidates = bands.sliced(first_per_timestamp)
    n_bands = bands.hot.max_slices
    period_start = F.col(_TICK) - F.col(_PHASE)
    while n_bands > 1:
        candidates = _scan_chains(
            candidates, [*keys, SLICE], id_col, period, restart=period_start
        )
        candidates = candidates.withColumn(
            SLICE, floor(F.col(SLICE) / BANDS_MERGED_PER_PASS)
        )
        n_bands = -(-n_bands // BANDS_MERGED_PER_PASS)
    return candidates.drop(SLICE, _PHASE)


def _scan_chains(
    rows: DataFrame, group_by: Sequence[str], id_col: str, period: int, restart: Column
) -> DataFrame:
    """Return the rows on chains that start at a group's first row or wherever ``restart`` changes.

    Each kept row accumulates the weights of the rows dropped after it. Gaps are capped at one
    period and each group starts with a full gap, so the scan needs no keys or absolute timestamps.
    """
    time_order = asc_nulls_last([_TICK, id_col])
    window = Window.partitionBy(*cols(group_by)).orderBy(*time_order)
    gap = least(F.col(_TICK) - lag(_TICK).over(window), lit(period))
    is_chain_start = ~restart.eqNullSafe(lag(restart).over(window))
    prepared = rows.withColumns({_GAP: gap, _SEED: is_chain_start})
    ordered = prepared.sortWithinPartitions(*cols(group_by), *time_order)
    return ordered.mapInArrow(_make_partition_scanner(period), rows.schema)


def _make_partition_scanner(period: int) -> Callable[[Batches], Batches]:
    """Build a sorted-partition scanner as a closure, so executors do not need solerow installed."""

    def scan_partition(batches: Batches) -> Batches:
        pending, pending_times = [], np.empty(0, np.int64)
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch.drop_columns([_GAP, _SEED])])
            times = np.concatenate([pending_times, np.cumsum(batch[_GAP].to_numpy())])
            is_chain_start = batch[_SEED].to_numpy(zero_copy_only=False)

            # Mark reachable rows by pointer doubling. The last entry is an end-of-batch sentinel.
            reachable = np.concatenate(
                [np.ones(len(pending_times), bool), is_chain_start, [True]]
            )
            next_index = np.append(np.searchsorted(times, times + period), len(times))
            while not reachable[targets := next_index[reachable]].all():
                reachable[targets] = True
                next_index = next_index[next_index]

            indices = np.flatnonzero(reachable[:-1])
            weights = np.add.reduceat(rows[_WEIGHT].to_numpy(), indices)
            weight_index = rows.schema.get_field_index(_WEIGHT)
            retained = rows.take(indices).set_column(
                weight_index, rows.field(weight_index), pa.array(weights)
            )

            # Carry over rows whose cooldown extends past the end of this batch.
            retained_times = times[indices] - times[-1]
            n_finalized = np.searchsorted(retained_times, -period, side="right")
            pending = [retained.slice(n_finalized)]
            pending_times = retained_times[n_finalized:]
            yield retained.slice(0, n_finalized)
        yield from pending

    return scan_partition
