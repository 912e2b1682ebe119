"""Classify the outcome of each delivery when loading a raw feed into a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from solerow.functions.columns import col, cols, unique_names
from solerow.layouts import Feed
from solerow.operators.audit import mark_duplicates
from solerow.operators.ordered import KeyOrder
from solerow.sources.workspace import materialize
from solerow.validation import require_comparable


@dataclass(frozen=True)
class CleaningRules:
    """Rules for identifying invalid and duplicate deliveries.

    Attributes:
        feed: The feed layout. Its key identifies redeliveries and must not be null.
        event_time: The event timestamp column; must not be null.
        action: The columns on which a double submit matches the preceding event.
        double_submit_gap: The maximum time between that event and a double submit.
    """

    feed: Feed
    event_time: str
    action: Sequence[str]
    double_submit_gap: timedelta

    @property
    def defect(self) -> Column:
        """The reason a delivery is invalid, or null if it is valid."""
        required_cols = [*self.feed.keys, self.event_time]
        return coalesce(
            *[when(col(name).isNull(), f"{name} is null") for name in required_cols]
        )


def classify_deliveries(
    deliveries: DataFrame, stored: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return each delivery's id, key, action and outcome (``fate``), reading only required columns.

    Each stage processes only the rows left by earlier stages: ``quarantined``, ``redelivered``,
    ``double_submit`` (even after another double submit), ``already_stored``, and finally ``added``.
    """
    feed = rules.feed
    event_time = col(rules.event_time)
    feed.check(deliveries)
    require_comparable(deliveries, action=rules.action, event_time=[rules.event_time])
    output_cols = unique_names(feed.delivery_id, *feed.keys, *rules.action)
    rows = deliveries.select(
        *cols(unique_names(*output_cols, feed.received_at, rules.event_time))
    )
    valid_rows = rows.filter(rules.defect.isNull())
    marked = materialize(
        mark_duplicates(valid_rows, feed.keys, feed.arrival, feed.delivery_id)
    )
    first_deliveries = marked.filter("NOT is_duplicate")
    order = KeyOrder.fit(
        first_deliveries, rules.action, [rules.event_time, feed.delivery_id]
    )
    stored_keys = stored.select(
        *cols(feed.keys), lit(True).alias("__stored")
    ).distinct()
    outcome = (
        when(
            event_time - F.col("__previous") <= lit(rules.double_submit_gap),
            "double_submit",
        )
        .when(F.col("__stored"), "already_stored")
        .otherwise("added")
    )
    return (
        order.previous(first_deliveries, "__previous", event_time)
        .join(stored_keys, list(feed.keys), "left")
        .select(*cols(output_cols), outcome.alias("fate"))
        .union(
            marked.filter("is_duplicate").select(*cols(output_cols), lit("redelivered"))
        )
        .union(
            rows.filter(rules.defect.isNotNull()).select(
                *cols(output_cols), lit("quarantined")
            )
        )
    )
