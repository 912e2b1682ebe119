"""Detect replayed insert batches by content digest or retry token."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from solerow.functions.columns import col, cols, pack, ascending_sort_key, exclude_names
from solerow.functions.hashing import multiset_digest, row_fingerprint
from solerow.operators.audit import count_new_keys_by_period
from solerow.operators.ordered import KeyOrder
from solerow.operators.skew import HotKeys
from solerow.sources.workspace import materialize_and_count
from solerow.validation import require_comparable


@dataclass(frozen=True)
class BatchHeaderLayout:
    """Column mapping for a header table with one row per batch insert attempt.

    Attributes:
        batch_id: Unique per attempt; the batch's rows have a column of the same name.
        received_at: When the attempt arrived.
        producer: The producer that sent the batch.
        token: Retry token, expected to be stable across retries; may be null.
        declared_rows: The row count declared by the producer; may be null.
    """

    batch_id: str
    received_at: str
    producer: str
    token: str
    declared_rows: str

    @property
    def arrival(self) -> list[str]:
        """The columns that sort attempts in arrival order."""
        return [self.received_at, self.batch_id]

    @property
    def claim(self) -> list[str]:
        """The idempotency key columns, shared by an attempt and its retries."""
        return [self.producer, self.token]

    @property
    def columns(self) -> list[str]:
        """All columns in the layout."""
        return [*self.arrival, *self.claim, self.declared_rows]

    def select(self, headers: DataFrame) -> DataFrame:
        """Select the layout's columns from ``headers``; raise ``SchemaError`` if one is missing."""
        require_comparable(headers, header=self.columns)
        return headers.select(*cols(self.columns))


def compute_batch_digests(df: DataFrame, batch_col: str) -> DataFrame:
    """Compute one ``digest`` per batch, equal for batches with the same multiset of rows."""
    content_cols = exclude_names(df.columns, [batch_col])
    require_comparable(df, batch_col=[batch_col], content=content_cols)
    return (
        df.select(
            col(batch_col), row_fingerprint(df, content_cols).alias("__fingerprint")
        )
        .groupBy(col(batch_col))
        .agg(multiset_digest(F.col("__fingerprint")).alias("digest"))
    )


def mark_replays(
    digests: DataFrame, batch_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``replay_of``: the first batch with the same digest, or null for that batch itself."""
    digests, n_batches = materialize_and_count(digests)
    first_batch_id = min_by(col(batch_col), ascending_sort_key(order_by))
    return (
        HotKeys.find(digests, ["digest"], n_batches)
        .attach(digests, "replay_of", first_batch_id, spread_by=[batch_col])
        .withColumn("replay_of", nullif("replay_of", col(batch_col)))
    )


def join_rows_to_batches(
    df: DataFrame, batches: DataFrame, batch_col: str
) -> DataFrame:
    """Inner join ``df`` to ``batches`` on ``batch_col``, adding the batch's columns to each row.

    Very large batches are spread across many tasks to avoid skew.
    """
    spread_by = exclude_names(df.columns, [batch_col])
    return HotKeys.find(df, [batch_col]).lookup(df, batches, "inner", spread_by)


def drop_replayed_batches(df: DataFrame, batch_col: str) -> DataFrame:
    """Deduplicate batches with the same multiset of rows, keeping the lowest-id batch in full.

    Batches that only partially overlap are both kept.
    """
    marked = mark_replays(compute_batch_digests(df, batch_col), batch_col, [batch_col])
    originals = marked.filter(F.col("replay_of").isNull()).select(col(batch_col))
    return join_rows_to_batches(df, originals, batch_col)


def batch_overlap(df: DataFrame, batch_col: str) -> DataFrame:
    """Count the distinct rows of each batch that also appear in a batch with a lower id.

    Returns ``n_rows``, ``n_distinct``, ``n_seen`` and a ``verdict``: ``new``, ``overlap`` or
    ``covered``. This detects retries that were truncated or extended.
    """
    n_seen = F.col("n_seen")
    verdict = (
        when(n_seen == 0, "new")
        .when(n_seen == F.col("n_keys"), "covered")
        .otherwise("overlap")
    )
    return count_new_keys_by_period(
        df, exclude_names(df.columns, [batch_col]), batch_col
    ).select(
        col(batch_col),
        "n_rows",
        F.col("n_keys").alias("n_distinct"),
        n_seen,
        verdict.alias("verdict"),
    )


def detect_recent_retries(
    headers: DataFrame, rows: DataFrame, layout: BatchHeaderLayout, max_gap: timedelta
) -> DataFrame:
    """Distinguish retries from intentional repeats, for batches with both a header and rows.

    ``previous_id`` is the producer's most recent earlier batch with the same content. ``is_retry``
    is true if that batch arrived at most ``max_gap`` earlier.
    """
    attempts, n_attempts = materialize_and_count(
        _join_headers_to_digests(headers, rows, layout)
    )
    order = KeyOrder.fit(
        attempts, ["digest", layout.producer], layout.arrival, n_attempts
    )
    previous = F.col("__previous")
    is_recent = col(layout.received_at) - previous[layout.received_at] <= lit(max_gap)
    return order.previous(attempts, "__previous", pack(layout.arrival)).select(
        col(layout.batch_id),
        previous[layout.batch_id].alias("previous_id"),
        coalesce(is_recent, lit(False)).alias("is_retry"),
    )


def measure_window_coverage(
    headers: DataFrame,
    rows: DataFrame,
    layout: BatchHeaderLayout,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Compare deduplication window sizes for a loader that retains each producer's last N digests.

    For each ``window_size``, ``n_caught`` counts the batches whose content the same producer sent
    at most that many batches earlier, and ``n_missed`` those that repeat an older one.
    """
    attempts, n_attempts = materialize_and_count(
        _join_headers_to_digests(headers, rows, layout)
    )
    by_producer, by_content = (
        KeyOrder.fit(attempts, keys, layout.arrival, n_attempts)
        for keys in ([layout.producer], ["digest", layout.producer])
    )
    numbered = by_producer.row_number(attempts, "__place")
    distance = F.col("__place") - F.col("__previous")
    window_stats = [
        struct(
            lit(size).alias("window_size"),
            count_if(distance <= size).alias("n_caught"),
            count_if(distance > size).alias("n_missed"),
        )
        for size in window_sizes
    ]
    return (
        by_content.previous(numbered, "__previous", F.col("__place"))
        .agg(array(*window_stats).alias("outcomes"))
        .select(inline("outcomes"))
    )


def find_token_conflicts(
    headers: DataFrame, rows: DataFrame, layout: BatchHeaderLayout
) -> DataFrame:
    """Find retry tokens that a producer reused for complete batches with different rows.

    Deduplicating by these tokens would lose data. Returns ``n_batches``, ``n_contents`` and
    ``n_rows_skipped``: the row count summed over each distinct digest except the first to arrive.
    """
    idempotency_key = cols([layout.producer, layout.token])
    n_rows = F.col("digest.n_rows")
    is_complete = coalesce(n_rows == col(layout.declared_rows), lit(True))
    return (
        _join_headers_to_digests(headers, rows, layout)
        .filter(is_complete & col(layout.token).isNotNull())
        .groupBy(*idempotency_key, "digest")
        .agg(
            count("*").alias("__batches"),
            F.min(ascending_sort_key(layout.arrival)).alias("__first"),
        )
        .groupBy(*idempotency_key)
        .agg(
            F.sum("__batches").alias("n_batches"),
            count("*").alias("n_contents"),
            (F.sum(n_rows) - min_by(n_rows, "__first")).alias("n_rows_skipped"),
        )
        .filter(F.col("n_contents") > 1)
    )


def classify_by_token(
    headers: DataFrame, rows: DataFrame, layout: BatchHeaderLayout
) -> DataFrame:
    """Decide whether to load each batch based on its producer's retry token.

    ``verdict`` is ``orphan`` if the header is missing, and ``incomplete`` if the row count is zero
    or differs from the declared count. Among complete batches with the same producer and token, the
    first is ``loaded`` and the rest are ``retry``, with the loaded id in ``retry_of``. A truncated
    attempt is therefore not loaded and does not block its retry.

    Returns the batch id, producer, token, ``n_rows``, ``verdict`` and ``retry_of``.
    """
    require_comparable(rows, batch_id=[layout.batch_id])
    row_counts = rows.groupBy(col(layout.batch_id)).agg(count("*").alias("n_rows"))
    attempts = (
        layout.select(headers)
        .withColumn("has_header", lit(True))
        .join(row_counts, layout.batch_id, "full")
        .fillna({"has_header": False, "n_rows": 0})
    )
    classified = classify_attempts(attempts, layout)
    return classified.select(
        *cols([layout.batch_id, *layout.claim]), "n_rows", "verdict", "retry_of"
    )


def classify_attempts(
    attempts: DataFrame,
    layout: BatchHeaderLayout,
    loaded_batches: DataFrame | None = None,
    allow_extra_rows: bool = False,
) -> DataFrame:
    """Add the verdicts of ``classify_by_token`` to headers with ``has_header`` and ``n_rows``.

    ``loaded_batches`` were loaded earlier and take precedence over new attempts with their tokens.
    With ``allow_extra_rows``, a batch with more rows than declared counts as complete.
    """
    batch_id = col(layout.batch_id)
    n_rows = F.col("n_rows")
    reject_reason = F.col("__defect")
    declared = col(layout.declared_rows)
    is_incomplete = (n_rows == 0) | (
        n_rows < declared if allow_extra_rows else n_rows != declared
    )
    reject_reason_expr = when(~F.col("has_header"), "orphan").when(
        is_incomplete, "incomplete"
    )
    candidates = attempts.withColumns(
        {"__defect": reject_reason_expr, "__is_new": lit(True)}
    )
    if loaded_batches is not None:
        existing = loaded_batches.select(
            batch_id, *cols(layout.claim), lit(False).alias("__is_new")
        )
        candidates = candidates.unionByName(existing, allowMissingColumns=True)

    # Put each invalid or tokenless batch in its own group to exclude it from token deduplication.
    skip_dedup = reject_reason.isNotNull() | col(layout.token).isNull()
    candidates, n_candidates = materialize_and_count(
        candidates.withColumn("__alone", when(skip_dedup, batch_id))
    )
    first_batch_id = min_by(batch_id, ascending_sort_key(["__is_new", *layout.arrival]))
    retry_of = nullif("__holder", batch_id)
    verdict = coalesce(
        reject_reason, when(retry_of.isNull(), "loaded").otherwise("retry")
    )
    return (
        HotKeys.find(candidates, [*layout.claim, "__alone"], n_candidates)
        .attach(candidates, "__holder", first_batch_id, spread_by=[layout.batch_id])
        .filter("__is_new")
        .withColumns({"verdict": verdict, "retry_of": retry_of})
        .drop("__defect", "__is_new", "__alone", "__holder")
    )


def _join_headers_to_digests(
    headers: DataFrame, rows: DataFrame, layout: BatchHeaderLayout
) -> DataFrame:
    """Return the header and ``digest`` of each batch that has both a header and rows."""
    return compute_batch_digests(rows, layout.batch_id).join(
        layout.select(headers), layout.batch_id
    )
