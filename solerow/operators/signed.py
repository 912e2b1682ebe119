"""Append-only signed logs: a state row (sign 1) records a version, a cancel row (-1) retracts it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, max_by, signum, when

from solerow.functions.columns import col, cols, pack, total, unique_names
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import drop_exact_duplicates
from solerow.sources.workspace import materialize_and_count
from solerow.validation import require_columns, require_comparable


@dataclass(frozen=True)
class SignedLog:
    """Column mapping for a signed log.

    Attributes:
        keys: Columns that identify the logged entity.
        version: Column holding the version that a row records or cancels.
        sign: Column holding 1 or -1; rows with any other value are ignored.
        entry_id: Deduplication key; rows with the same value are counted once.
        logged_at: Column holding the time the row was appended to the log.
    """

    keys: Sequence[str]
    version: str
    sign: str
    entry_id: str
    logged_at: str

    @property
    def is_signed(self) -> Column:
        """Whether a row has a valid sign."""
        return col(self.sign).isin(1, -1)

    def entries(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a valid sign, with duplicate entries removed."""
        require_comparable(
            df, keys=self.keys, entry=[self.version, self.sign, self.entry_id]
        )
        return drop_exact_duplicates(df.filter(self.is_signed), [self.entry_id])


def collapse_signed_rows(df: DataFrame, log: SignedLog) -> DataFrame:
    """Return one row per key and version with a nonzero sum of signs, added as ``net``.

    Keeps the latest row whose sign matches that of ``net``. A cancel row that arrives before its
    state row is therefore retained and can still cancel it later.
    """
    return aggregate_net_versions(log.entries(df), log).filter(F.col("net") != 0)


def aggregate_net_versions(entries: DataFrame, log: SignedLog) -> DataFrame:
    """Collapse a table or stream of deduplicated entries with valid signs by key and version.

    Unlike ``collapse_signed_rows``, this keeps a fully cancelled version as its latest cancel row
    with ``net`` 0, so that a streaming query can emit the cancellation.
    """
    require_comparable(entries, logged_at=[log.logged_at])
    sign = col(log.sign)
    row = pack(entries.columns)
    arrival = pack([log.logged_at, log.entry_id])
    state_row, cancel_row = (
        max_by(row, when(sign == value, arrival)) for value in (1, -1)
    )
    net = F.sum(sign)
    return (
        entries.groupBy(*cols(log.keys), col(log.version))
        .agg(
            when(net > 0, state_row).otherwise(cancel_row).alias("__row"),
            net.alias("net"),
        )
        .select("__row.*", "net")
    )


def signed_totals(
    df: DataFrame, log: SignedLog, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute current totals per group directly from the signed rows.

    Returns ``net_keys`` (the sum of signs), ``net_<measure>`` for each measure, and
    ``n_unbalanced``, the number of keys with missing or duplicate rows. A key is unbalanced if any
    version has a net other than 0 or 1, or if more than one version is active.
    """
    require_comparable(df, group_by=group_by)
    require_columns(df, measures=measures)
    input_cols = unique_names(
        *group_by, *log.keys, log.version, log.sign, log.entry_id, *measures
    )
    key_cols = unique_names(*group_by, *log.keys)
    sign = col(log.sign).cast("long")
    net = F.col("net_keys")
    signed_measures = {
        "net_keys": sign,
        **{f"net_{name}": sign * col(name) for name in measures},
    }
    sums = [F.sum(col(name)).alias(name) for name in signed_measures]
    is_unbalanced = bool_or(~net.isin(0, 1)) | (count_if(net == 1) > 1)
    return (
        log.entries(df.select(*cols(input_cols)))
        .groupBy(*cols(key_cols), col(log.version))
        .agg(*[total(value).alias(name) for name, value in signed_measures.items()])
        .groupBy(*cols(key_cols))
        .agg(is_unbalanced.alias("__unbalanced"), *sums)
        .groupBy(*cols(group_by))
        .agg(*sums, count_if("__unbalanced").alias("n_unbalanced"))
    )


def compute_corrections(
    df: DataFrame, log: SignedLog, value_cols: Sequence[str]
) -> DataFrame:
    """Compute the corrections to append so that signed sums count each live key once.

    A state is a combination of key, version and ``value_cols``. A key's latest state, ordered by
    those columns, should net to 1 if its net is positive. All other states should net to 0, so a
    cancelled key never reverts to an older version. Returns each state that needs correcting, with
    the sign of the rows to append and their count in ``n_rows``.
    """
    require_comparable(df, values=value_cols)
    state_cols = [log.version, *value_cols]
    net = F.col("net")
    projected = df.select(
        *cols(unique_names(*log.keys, *state_cols, log.sign, log.entry_id))
    )
    states, n_states = materialize_and_count(
        log.entries(projected)
        .groupBy(*cols([*log.keys, *state_cols]))
        .agg(total(log.sign).alias("net"))
    )
    correction = ((pack(state_cols) == F.col("__newest")) & (net > 0)).cast(
        "long"
    ) - net
    return (
        HotKeys.find(states, log.keys, n_states)
        .attach(states, "__newest", F.max(pack(state_cols)), spread_by=state_cols)
        .filter(correction != 0)
        .select(
            *cols([*log.keys, *state_cols]),
            signum(correction).cast(df.schema[log.sign].dataType).alias(log.sign),
            F.abs(correction).alias("n_rows"),
        )
    )
