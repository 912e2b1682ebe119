"""Exact deduplication of tables and streams on Apache Spark.

The most common operations are re-exported here. See ``solerow.operators``, ``solerow.tables``
and ``solerow.streaming`` for the full API, and ``solerow.plans`` for example jobs.
"""

from solerow.errors import (
    DestinationError,
    NotConvergedError,
    SchemaError,
    VerificationError,
)
from solerow.layouts import ChangeLog, Feed
from solerow.operators.audit import duplicate_groups, duplicate_profile, mark_duplicates
from solerow.operators.batches import drop_replayed_batches
from solerow.operators.merging import merge_duplicates
from solerow.operators.sequences import drop_consecutive
from solerow.operators.survivors import (
    dedup_by_content,
    distinct_rows,
    keep_first,
    keep_latest,
    keep_latest_live,
    keep_n_per_key,
    new_rows,
    union_distinct,
    upsert_latest,
)
from solerow.streaming.operators import stream_dedup, stream_dedup_within, stream_latest
from solerow.tables.snapshots import compact, current_view

__all__ = [
    "ChangeLog",
    "DestinationError",
    "Feed",
    "NotConvergedError",
    "SchemaError",
    "VerificationError",
    "compact",
    "current_view",
    "dedup_by_content",
    "distinct_rows",
    "drop_consecutive",
    "drop_replayed_batches",
    "duplicate_groups",
    "duplicate_profile",
    "keep_first",
    "keep_latest",
    "keep_latest_live",
    "keep_n_per_key",
    "mark_duplicates",
    "merge_duplicates",
    "new_rows",
    "stream_dedup",
    "stream_dedup_within",
    "stream_latest",
    "union_distinct",
    "upsert_latest",
]
