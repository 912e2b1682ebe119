"""Jobs that read record changes from a folder or a view instead of the catalog tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from solerow.plans.roles import CHANGE_LINE_SCHEMA
from solerow.sources.folders import Location
from solerow.streaming.ingest import JsonLinesIngestJob

LIVE_TOTALS_BY_STATUS = """
    SELECT status, count(*) AS n_records, coalesce(sum(amount), 0) AS amount_total
    FROM IDENTIFIER(:view)
    WHERE deleted IS NOT TRUE
    GROUP BY status
"""


def live_totals_by_status(spark: SparkSession, view: str) -> DataFrame:
    """Query a current-state view for the count and total amount of live records per status."""
    return spark.sql(LIVE_TOTALS_BY_STATUS, {"view": view})


def ingest_change_files(
    spark: SparkSession,
    landing_dir: Location,
    folder: Location,
    upload_name_fn: Callable[[Column], Column] | None = None,
) -> JsonLinesIngestJob:
    """Ingest new record change files from ``landing_dir`` and return the job."""
    job = JsonLinesIngestJob(
        spark,
        landing_dir,
        folder,
        CHANGE_LINE_SCHEMA,
        ["record_key"],
        ["ver", "change_id"],
        upload_name_fn,
    )
    job.run()
    return job
