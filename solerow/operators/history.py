"""Derive point-in-time state, validity intervals and net changes from a change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from solerow.functions.columns import (
    col,
    cols,
    is_live,
    pack,
    sum_type,
    unique_names,
    unpack,
)
from solerow.functions.hashing import hash_prefixed_keys
from solerow.functions.times import timestamp_ntz_lit
from solerow.layouts import ChangeLog
from solerow.operators.daily import daily_running_totals
from solerow.operators.ordered import KeyOrder
from solerow.operators.sequences import drop_consecutive_duplicates
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import (
    drop_exact_duplicates,
    keep_latest,
    union_stored_and_incoming,
)
from solerow.validation import require_columns, require_comparable


def state_as_of(
    df: DataFrame, log: ChangeLog, timestamps: Sequence[datetime], fields: Sequence[str]
) -> DataFrame:
    """Return the records that were live just before each timestamp, in one pass over the log.

    Returns ``as_of``, the keys and the ``fields`` of each record's latest row at that time.
    """
    log.check(df)
    require_columns(df, fields=fields)
    logged_at = col(log.logged_at)
    row = pack(unique_names(*fields, log.deleted))

    def aggregate_state(as_of: Column) -> Column:
        latest = max_by(row, when(logged_at < as_of, pack(log.order_by)))
        return struct(as_of.alias("as_of"), latest.alias("__row"))

    states = array(
        *[aggregate_state(timestamp_ntz_lit(ts)) for ts in sorted(set(timestamps))]
    )
    latest = F.col("__row")
    return (
        df.filter(logged_at < timestamp_ntz_lit(max(timestamps)))
        .groupBy(*hash_prefixed_keys(log.keys))
        .agg(states.alias("__states"))
        .select(*cols(log.keys), inline("__states"))
        .filter(latest.isNotNull() & is_live(latest[log.deleted]))
        .select("as_of", *cols(log.keys), *unpack("__row", fields))
    )


def version_history(
    df: DataFrame, log: ChangeLog, fields: Sequence[str], changed_at: str
) -> DataFrame:
    """Build an SCD Type 2 history with the version and time range of each record state.

    Drops rows with a null version, rows that lose a version tie-break, and no-op updates. A
    tombstone closes an interval without opening one. Returns the keys, ``from_ver``, ``to_ver``,
    ``valid_from``, ``valid_to``, the ``fields`` and ``is_current``. Upper bounds are exclusive.
    """
    log.check(df)
    require_comparable(df, fields=fields, changed_at=[changed_at])
    order = KeyOrder.fit(df, log.keys, [log.version])
    versioned = df.filter(col(log.version).isNotNull())
    versions = keep_latest(versioned, [*log.keys, log.version], [log.change_id])
    states = drop_consecutive_duplicates(
        order.sliced(versions), order, _record_state(log, fields)
    )
    successor = F.col("__successor")
    return (
        order.following(states, "__successor", pack([log.version, changed_at]))
        .filter(is_live(log.deleted))
        .select(
            *cols(log.keys),
            col(log.version).alias("from_ver"),
            successor[log.version].alias("to_ver"),
            col(changed_at).alias("valid_from"),
            successor[changed_at].alias("valid_to"),
            *cols(fields),
            successor.isNull().alias("is_current"),
        )
    )


def net_changes(
    snapshot: DataFrame, changes: DataFrame, log: ChangeLog, fields: Sequence[str]
) -> DataFrame:
    """Compute the minimal inserts, updates and deletes that bring ``snapshot`` up to date.

    Returns the keys, ``change_kind``, the new version and the new ``fields``, which are null for a
    delete. Stale, duplicate and reverted changes produce no rows.
    """
    log.check(snapshot)
    require_comparable(snapshot, fields=fields)
    version = struct(
        pack([*log.order_by, "__stored"]).alias("rank"),
        when(is_live(log.deleted), pack(fields)).alias("live"),
    )
    stored_version = when(F.col("__stored"), version)
    old = F.col("__old.live")
    new = F.col("__new.live")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        union_stored_and_incoming(snapshot, changes, "__stored")
        .groupBy(*hash_prefixed_keys(log.keys))
        .agg(F.max(stored_version).alias("__old"), F.max(version).alias("__new"))
        .filter(~old.eqNullSafe(new))
        .select(
            *cols(log.keys),
            change_kind.alias("change_kind"),
            F.col("__new.rank")[log.version].alias(log.version),
            *[new[field].alias(field) for field in fields],
        )
    )


def compute_daily_live_totals(
    df: DataFrame, log: ChangeLog, amount_col: str
) -> DataFrame:
    """Compute end-of-day ``n_live``, ``n_deleted`` and ``live_amount`` for each ``logged_day``.

    Sums each record's deltas between successive days with changes, so the cost scales with the
    number of changes rather than records times days.
    """
    log.check(df)
    require_comparable(df, amount=[amount_col])
    live = is_live(log.deleted)
    measures = {
        "n_live": live.cast("long"),
        "n_deleted": (~live).cast("long"),
        "live_amount": coalesce(when(live, col(amount_col)), lit(0)),
    }
    version = struct(
        pack(log.order_by), *[value.alias(name) for name, value in measures.items()]
    )
    daily_window = Window.partitionBy(*cols(log.keys)).orderBy("logged_day")
    curr, prev = F.col("__now"), F.col("__before")
    deltas = (
        df.groupBy(
            *hash_prefixed_keys(log.keys),
            col(log.logged_at).cast("date").alias("logged_day"),
        )
        .agg(F.max(version).alias("__now"))
        .withColumn("__now", F.max(curr).over(daily_window))
        .withColumn("__before", lag(curr).over(daily_window))
        .select(
            "logged_day",
            *[
                (curr[name] - coalesce(prev[name], lit(0))).alias(name)
                for name in measures
            ],
        )
    )
    return daily_running_totals(deltas, "logged_day", list(measures)).withColumn(
        "live_amount", F.col("live_amount").cast(sum_type(df, amount_col))
    )


def join_state_as_of(
    events: DataFrame,
    time_col: str,
    id_col: str,
    changes: DataFrame,
    log: ChangeLog,
    fields: Sequence[str],
    resembles: DataFrame | None = None,
) -> DataFrame:
    """As-of join each event to the ``fields`` of the record version current at its event time.

    The fields are null if the record was unknown or deleted at that time. Events and changes are
    sorted into one timeline per record, so each event matches at most one version. If ``events`` is
    expensive to compute, pass a similarly distributed table as ``resembles`` for hot key detection.
    """
    log.check(changes)
    require_comparable(changes, fields=fields)
    require_comparable(events, keys=log.keys, order_by=[time_col, id_col])
    version = pack(unique_names(*log.order_by, log.deleted, *fields))
    versions = changes.select(
        *cols(log.keys),
        col(log.logged_at).alias(time_col),
        col(log.change_id).alias("__change"),
        version.alias("__version"),
    )

    def build_timeline(events_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        projected_df = events_df.select(*cols(events.columns))
        return projected_df.unionByName(changes_df, allowMissingColumns=True)

    # Nulls sort last, so an event comes after any changes with the same timestamp.
    sample_source = build_timeline(events if resembles is None else resembles, versions)
    order = KeyOrder.fit(sample_source, log.keys, [time_col, "__change", id_col])
    latest = F.col("__latest")
    visible = when(is_live(latest[log.deleted]) & col(time_col).isNotNull(), latest)
    return (
        order.running_max(
            build_timeline(events, versions.distinct()), "__latest", F.col("__version")
        )
        .filter(F.col("__version").isNull())
        .withColumn("__visible", visible)
        .select(*cols(events.columns), *unpack("__visible", fields))
    )


def trim_history(df: DataFrame, log: ChangeLog, cutoff: datetime) -> DataFrame:
    """Compact the log by dropping duplicates and superseded versions logged before ``cutoff``.

    If a record's latest version is a tombstone logged before the cutoff, all its rows are dropped.
    This includes recently logged stale rows, which would otherwise resurrect the record.
    """
    log.check(df)
    latest = F.col("__latest")
    cutoff_ts = timestamp_ntz_lit(cutoff)
    latest_agg = F.max(pack(unique_names(*log.order_by, log.logged_at, log.deleted)))
    is_retained = is_live(latest[log.deleted]) | (latest[log.logged_at] >= cutoff_ts)
    is_latest = col(log.change_id) == latest[log.change_id]
    retained_df = (
        HotKeys.find(df, log.keys)
        .attach(df, "__latest", latest_agg, spread_by=[log.change_id])
        .filter(is_retained & (is_latest | (col(log.logged_at) >= cutoff_ts)))
        .drop("__latest")
    )
    return drop_exact_duplicates(retained_df, [*log.keys, log.change_id])


def accept_changes(
    current: DataFrame, changes: DataFrame, log: ChangeLog, fields: Sequence[str]
) -> DataFrame:
    """Return the changes that supersede their record's ``current`` row and all earlier arrivals.

    ``is_real`` is true if a change is its record's first, or differs from the previously accepted
    one in ``fields`` or deletion status. ``current`` must have at most one row per record.
    """
    return _filter_accepted_changes(current, changes, log, fields).select(
        *cols(changes.columns), "is_real"
    )


def to_signed_rows(df: DataFrame, log: ChangeLog, fields: Sequence[str]) -> DataFrame:
    """Convert a version log into signed retraction and addition rows that can be summed.

    Each effective change to ``fields`` retracts the previous live state with ``row_sign`` -1 and
    adds the new live state with ``row_sign`` 1. The signed sum up to any point in time equals the
    total over the records live at that time, with no further deduplication needed.
    """

    def with_sign(state: Column, sign: int) -> Column:
        return state.withField("row_sign", lit(sign))

    deltas = array(
        with_sign(F.col("__previous"), -1), with_sign(_record_state(log, fields), 1)
    )
    required_cols = unique_names(
        *log.keys, *log.order_by, *log.arrival, log.deleted, *fields
    )
    require_columns(df, columns=required_cols)
    changes = df.select(*cols(required_cols))
    return (
        _filter_accepted_changes(changes.limit(0), changes, log, fields)
        .filter("is_real")
        .select(*cols([log.change_id, log.logged_at, *log.keys]), inline(deltas))
        .filter("__live")
        .drop("__live")
    )


def _filter_accepted_changes(
    current: DataFrame, changes: DataFrame, log: ChangeLog, fields: Sequence[str]
) -> DataFrame:
    """Return the accepted changes with ``is_real`` and their record's ``__previous`` state."""
    log.check(changes)
    require_comparable(changes, fields=fields)
    is_stored = F.col("__stored")
    state = _record_state(log, fields)
    rank = pack([*log.order_by, "__stored"])
    arrival_order = ["__incoming", *log.arrival]
    order = KeyOrder.fit(
        changes.withColumn("__incoming", lit(True)), log.keys, arrival_order
    )
    incoming = drop_exact_duplicates(changes, [*log.keys, log.change_id])
    rows = union_stored_and_incoming(current, incoming, "__stored").withColumn(
        "__incoming", ~is_stored
    )
    ranked = order.running_max(order.sliced(rows), "__best", rank)
    return (
        order.previous(ranked.filter(rank == F.col("__best")), "__previous", state)
        .filter(~is_stored)
        .withColumn("is_real", ~state.eqNullSafe(F.col("__previous")))
    )


def _record_state(log: ChangeLog, fields: Sequence[str]) -> Column:
    """Build the struct of ``fields`` and live status used to detect changes between versions."""
    return struct(*cols(fields), is_live(log.deleted).alias("__live"))
