"""Compute exact duplicate metrics and diagnostics for a table without removing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    concat_ws,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    min_by,
    posexplode,
    struct,
    try_add,
    when,
)

from solerow.functions.columns import col, cols, ascending_sort_key, total, unique_names
from solerow.functions.hashing import multiset_digest, row_fingerprint
from solerow.functions.text import text_key
from solerow.layouts import ChangeLog, Feed
from solerow.operators.joins import join_on_keys
from solerow.operators.ordered import KeyOrder
from solerow.operators.sketches import estimate_duplicate_profile
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import keep_first, union_stored_and_incoming
from solerow.validation import require_columns, require_comparable, require_same_schema

VERSION_ANOMALIES = ("n_replays", "n_unversioned", "n_tied", "n_gaps", "n_out_of_order")


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``."""
    return _count_rows_per_key(df, keys).filter(F.col("n_rows") > 1)


def duplicate_profile(
    df: DataFrame, keys: Sequence[str], rsd: float | None = None
) -> DataFrame:
    """Return one row: ``n_rows``, ``n_keys`` and ``n_surplus`` (rows deduplication would remove).

    With ``rsd``, the key count is estimated to that relative standard deviation without a shuffle.
    """
    if rsd is not None:
        return estimate_duplicate_profile(df, keys, rsd)
    return (
        _count_rows_per_key(df, keys)
        .agg(total("n_rows").alias("n_rows"), count("*").alias("n_keys"))
        .withColumn("n_surplus", F.col("n_rows") - F.col("n_keys"))
    )


def mark_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``survivor_id`` (the unique id of the key's first row) and an ``is_duplicate`` flag."""
    require_comparable(df, keys=keys, order_by=order_by, id_col=[id_col])
    first_id = min_by(col(id_col), ascending_sort_key(order_by))
    return (
        HotKeys.find(df, keys)
        .attach(df, "survivor_id", first_id, spread_by=[id_col])
        .withColumn("is_duplicate", ~col(id_col).eqNullSafe(F.col("survivor_id")))
    )


def find_conflicting_duplicates(
    df: DataFrame, keys: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Find keys whose duplicates have different payloads, so the choice of survivor matters.

    Returns ``n_rows``, ``n_variants`` (distinct payloads) and ``differing``, the comma-separated
    payload columns that take more than one value.
    """
    require_comparable(df, keys=keys, payload=payload)
    differing = concat_ws(
        ",", *[when(_has_multiple_values(col(name)), name) for name in payload]
    )
    return (
        _count_rows_per_key(df, [*keys, *payload])
        .groupBy(*cols(keys))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_variants"),
            differing.alias("differing"),
        )
        .filter(F.col("n_variants") > 1)
    )


def find_spelling_variants(
    df: DataFrame, scope: Sequence[str], text_col: str
) -> DataFrame:
    """Find text keys in a ``scope`` that differ only in case, surrounding spaces or Unicode form.

    Exact deduplication treats these as distinct, which may be unintended. Returns ``folded_key``,
    ``n_spellings``, ``n_rows`` and ``usual_spelling`` (the most frequent, or the smallest if tied).
    """
    spelling = col(text_col)
    return (
        _count_rows_per_key(df, [*scope, text_col])
        .withColumn("folded_key", text_key(spelling))
        .filter(F.col("folded_key").isNotNull())
        .groupBy(*cols(scope), "folded_key")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n_rows").alias("n_rows"),
            min_by(spelling, struct(-F.col("n_rows"), spelling)).alias(
                "usual_spelling"
            ),
        )
        .filter(F.col("n_spellings") > 1)
    )


def count_new_keys_by_period(
    df: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Count new and previously seen keys in each period, such as a day or a batch.

    Returns ``n_rows``, ``n_keys`` (distinct in the period), ``n_seen`` (those that also occur in an
    earlier period) and ``n_new`` (the rest). ``period`` must not be null. Grouping sets aggregate
    by key and period and by key alone in one pass, which avoids a self-join.
    """
    require_comparable(df, keys=keys, period=[period])
    key_period_cols = cols([*keys, period])
    is_key_total = F.col("__whole_key")
    return (
        df.withColumn("__period", col(period))
        .groupingSets([key_period_cols, cols(keys)], *key_period_cols)
        .agg(
            (grouping(col(period)) == 1).alias("__whole_key"),
            F.min("__period").alias("__period"),
            count("*").alias("__n"),
        )
        .select(F.col("__period").alias(period), "__whole_key", "__n")
        .groupBy(col(period))
        .agg(
            total(when(~is_key_total, F.col("__n"))).alias("n_rows"),
            count_if(~is_key_total).alias("n_keys"),
            (count_if(~is_key_total) - count_if(is_key_total)).alias("n_seen"),
            count_if(is_key_total).alias("n_new"),
        )
    )


def reconcile_extracts(
    stored: DataFrame, feed: DataFrame, keys: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Return keys that differ between a stored table and its feed, with ``n_stored`` and ``n_feed``.

    ``verdict`` is the first match among ``only_feed``, ``only_stored``, ``conflict`` (a stored
    payload was never delivered) and ``stored_twice``. The tables are unioned and aggregated because
    a join would fan out on duplicate keys.
    """
    for table in (stored, feed):
        require_comparable(table, keys=keys, payload=payload)
    compare_cols = cols([*keys, *payload])
    is_stored = F.col("__stored")
    n_stored = F.col("n_stored")
    n_feed = F.col("n_feed")
    verdict = (
        when(n_stored == 0, "only_feed")
        .when(n_feed == 0, "only_stored")
        .when(F.col("__undelivered"), "conflict")
        .when(n_stored > 1, "stored_twice")
    )
    return (
        union_stored_and_incoming(
            stored.select(*compare_cols), feed.select(*compare_cols), "__stored"
        )
        .groupBy(*compare_cols)
        .agg(
            count_if(is_stored).alias("n_stored"), count_if(~is_stored).alias("n_feed")
        )
        .groupBy(*cols(keys))
        .agg(
            bool_or(n_feed == 0).alias("__undelivered"),
            F.sum(n_stored).alias("n_stored"),
            F.sum(n_feed).alias("n_feed"),
        )
        .select(*cols(keys), "n_stored", "n_feed", verdict.alias("verdict"))
        .filter(F.col("verdict").isNotNull())
    )


def diverging_partitions(
    stored: DataFrame, expected: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Find partitions where two tables differ when compared as multisets of rows.

    Returns ``n_stored`` and ``n_expected`` for each. Rows are aggregated into digests map-side,
    so only one row per partition and input task is shuffled.
    """
    require_comparable(stored, columns=unique_names(*stored.columns, *partition_by))
    combined = union_stored_and_incoming(stored, expected, "__stored")
    is_stored = F.col("__stored")
    digest = F.col("__digest")
    stored_digest = F.max(when(is_stored, digest))
    expected_digest = F.max(when(~is_stored, digest))
    return (
        combined.withColumn("__fingerprint", row_fingerprint(combined, stored.columns))
        .groupBy(*cols(partition_by), is_stored)
        .agg(multiset_digest(F.col("__fingerprint")).alias("__digest"))
        .groupBy(*cols(partition_by))
        .agg(
            coalesce(stored_digest["n_rows"], lit(0)).alias("n_stored"),
            coalesce(expected_digest["n_rows"], lit(0)).alias("n_expected"),
            stored_digest.eqNullSafe(expected_digest).alias("__equal"),
        )
        .filter(~F.col("__equal"))
        .drop("__equal")
    )


def find_partitions_to_reload(
    stored: DataFrame, deliveries: DataFrame, feed: Feed, partition_by: Sequence[str]
) -> DataFrame:
    """Find partitions where ``stored`` does not match the feed's first delivery of each event.

    Returns ``n_stored``, ``n_expected``, ``n_unfed`` (stored rows whose key is not in the feed) and
    a ``verdict``. Partitions marked ``not_loaded`` or ``differs`` can be reloaded from the feed.
    Those marked ``not_in_feed`` are fully or partly missing from it and must not be reloaded, as
    that would delete events. Rows are fingerprinted map-side, so no payload is shuffled.
    """
    feed.check(deliveries)
    require_comparable(stored, columns=unique_names(*stored.columns, *partition_by))
    require_same_schema(stored.schema, deliveries.select(*cols(stored.columns)).schema)
    fingerprint = row_fingerprint(stored, stored.columns).alias("__row")
    group_cols = unique_names(*feed.keys, *partition_by)
    arrivals = deliveries.select(
        *cols(unique_names(*group_cols, *feed.arrival)), fingerprint
    )
    expected = keep_first(arrivals, feed.keys, feed.arrival).select(
        *cols(group_cols), "__row"
    )
    actual = stored.select(*cols(group_cols), fingerprint)
    mismatched = diverging_partitions(actual, expected, partition_by)

    stored_keys = stored.groupBy(*cols(group_cols)).agg(count("*").alias("__n"))
    unmatched_counts = (
        join_on_keys(
            stored_keys,
            deliveries.select(*cols(feed.keys)).distinct(),
            feed.keys,
            "anti",
        )
        .groupBy(*cols(partition_by))
        .agg(F.sum("__n").alias("n_unfed"))
    )
    verdict = (
        when((F.col("n_expected") == 0) | (F.col("n_unfed") > 0), "not_in_feed")
        .when(F.col("n_stored") == 0, "not_loaded")
        .otherwise("differs")
    )
    result_cols = {"n_unfed": coalesce("n_unfed", lit(0)), "verdict": verdict}
    return join_on_keys(mismatched, unmatched_counts, partition_by, "left").withColumns(
        result_cols
    )


def measure_join_fanout(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], amount: str
) -> DataFrame:
    """Find keys whose fact rows would fan out in a join with ``lookup``, without running the join.

    Returns ``n_facts``, ``n_lookup_rows``, their product ``n_pairs``, and ``excess_amount``: the
    error the fan-out would add to a sum of ``amount`` over the joined rows.
    """
    for table in (facts, lookup):
        require_comparable(table, keys=keys)
    require_columns(facts, amount=[amount])
    is_fact = F.col("__is_fact")
    n_facts = F.col("n_facts")
    n_lookup_rows = F.col("n_lookup_rows")
    fact_rows = facts.select(*cols(keys), lit(True).alias("__is_fact"), col(amount))
    lookup_rows = lookup.select(*cols(keys), lit(False).alias("__is_fact"))
    return (
        fact_rows.unionByName(lookup_rows, allowMissingColumns=True)
        .groupBy(*cols(keys))
        .agg(
            count_if(is_fact).alias("n_facts"),
            count_if(~is_fact).alias("n_lookup_rows"),
            total(amount).alias("__amount"),
        )
        .filter((n_facts > 0) & (n_lookup_rows > 1))
        .withColumn("n_pairs", n_facts * n_lookup_rows)
        .withColumn("excess_amount", F.col("__amount") * (n_lookup_rows - 1))
        .drop("__amount")
    )


def find_version_anomalies(df: DataFrame, log: ChangeLog) -> DataFrame:
    """Find records whose integer versions alone cannot reliably determine a survivor.

    Besides ``n_changes``, each has at least one of: ``n_replays`` (repeated rows), ``n_unversioned``
    (changes without a version), ``n_tied`` (versions shared by several changes), ``n_gaps`` (gaps
    in the version sequence) and ``n_out_of_order`` (changes that arrived after a newer one).
    """
    log.check(df)
    keys, version = cols(log.keys), col(log.version)
    changes = _count_rows_per_key(
        df, unique_names(*log.keys, *log.order_by, *log.arrival)
    )
    order = KeyOrder.fit(df, log.keys, log.arrival)
    changes = order.running_max(changes, "__newest_so_far", version)

    # Each change also emits a marker row at version + 1. An existing version with no marker
    # starts a run of consecutive versions, so gaps are counted without sorting by version.
    is_change = F.col("__step") == 0
    n_changes = F.col("__changes")
    has_version = F.col("__version").isNotNull()
    exploded_versions = posexplode(array(version, try_add(version, lit(1))))
    per_version = (
        changes.select("*", exploded_versions.alias("__step", "__version"))
        .groupBy(*keys, "__version")
        .agg(
            count_if(is_change).alias("__changes"),
            total(when(is_change, F.col("n_rows") - 1)).alias("__replays"),
            count_if(is_change & (version < F.col("__newest_so_far"))).alias(
                "__out_of_order"
            ),
            bool_and(is_change).alias("__starts_run"),
        )
    )
    n_runs = count_if(has_version & F.col("__starts_run"))
    return (
        per_version.groupBy(*keys)
        .agg(
            F.sum(n_changes).alias("n_changes"),
            F.sum("__replays").alias("n_replays"),
            total(when(~has_version, n_changes)).alias("n_unversioned"),
            count_if(has_version & (n_changes > 1)).alias("n_tied"),
            greatest(n_runs - 1, lit(0)).alias("n_gaps"),
            F.sum("__out_of_order").alias("n_out_of_order"),
        )
        .filter(greatest(*VERSION_ANOMALIES) > 0)
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    require_comparable(df, keys=keys)
    return df.groupBy(*cols(keys)).agg(count("*").alias("n_rows"))


def _has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    is_partly_null = count(value).between(1, count("*") - 1)
    return is_partly_null | ~F.min(value).eqNullSafe(F.max(value))
