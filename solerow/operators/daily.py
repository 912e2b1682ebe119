"""Compute running totals from dated changes, with one row per calendar day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, explode, lead, sequence

from solerow.functions.columns import col, cols, total


def daily_running_totals(
    changes: DataFrame, day: str, measures: Sequence[str]
) -> DataFrame:
    """Return each measure's running total for every date from the first ``day`` to the last.

    Changes are summed per day first, so the unpartitioned window processes only one row per date.
    """
    date_window = Window.orderBy(col(day))
    end_date = coalesce(date_sub(lead(col(day)).over(date_window), 1), col(day))
    return (
        changes.groupBy(col(day))
        .agg(*[total(name).alias(name) for name in measures])
        .select(
            sequence(col(day), end_date).alias("__dates"),
            *[F.sum(col(name)).over(date_window).alias(name) for name in measures],
        )
        .select(explode("__dates").alias(day), *cols(measures))
    )
