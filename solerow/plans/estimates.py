"""Jobs that compute estimates using sketches, Bloom filters and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size, to_date, trunc

from solerow.operators import audit, redelivery, screening, sketches
from solerow.plans.roles import DELIVERIES, TENANT_EVENT_KEYS
from solerow.sources.catalog import read_table
from solerow.sources.folders import Location, publish
from solerow.sources.workspace import new_work_folder

LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def duplicate_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct keys and duplicate rows (2% RSD) without shuffling its rows."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return audit.duplicate_profile(deliveries, TENANT_EVENT_KEYS, rsd=0.02)


def distinct_users_from_summaries(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Store a user sketch per tenant and day, then merge them to estimate weekly distinct users."""
    folder = folder or new_work_folder(spark, "daily-user-summaries")
    deliveries = read_table(spark, data_dir, "deliveries")
    with_day = deliveries.withColumn("received_day", to_date("received_ts"))
    daily_sketches = sketches.build_key_sketches(
        with_day, ["user_id"], ["tenant_id", "received_day"]
    )
    stored_sketches = publish(daily_sketches, folder)
    weekly_counts = sketches.merge_key_sketches(
        stored_sketches.withColumn("week_start", trunc("received_day", "week")),
        ["tenant_id", "week_start"],
        size(collect_set("received_day")).cast("long").alias("n_days"),
    )
    return weekly_counts.withColumnRenamed("n_keys", "n_users")


def heavy_duplicates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that each account for more than 0.1% of all deliveries."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return sketches.find_heavy_hitters(deliveries, DELIVERIES.keys, one_in=1000)


def extract_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of the feed's events are already stored."""
    stored = read_table(spark, data_dir, "stored_events")
    deliveries = read_table(spark, data_dir, "deliveries")
    return sketches.estimate_overlap(stored, deliveries, DELIVERIES.keys)


def screen_new_keys_approx(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored event keys, and flag possible matches in the feed."""
    folder = folder or new_work_folder(spark, "stored-key-filter")
    stored = read_table(spark, data_dir, "stored_events")
    bloom_filter = screening.build_bloom_filter(stored, DELIVERIES.keys)
    bloom_filter = publish(bloom_filter, folder)
    deliveries = read_table(spark, data_dir, "deliveries")
    probe_results = screening.probe_bloom_filter(
        deliveries, DELIVERIES.keys, bloom_filter
    )
    return probe_results.withColumnRenamed("n_rows", "n_deliveries")


def redelivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-tenant quantiles of the lag between first delivery and redelivery."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return redelivery.compute_lag_quantiles(
        deliveries, DELIVERIES, ["tenant_id"], LAG_QUANTILES
    )


def sample_whole_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries for a deterministic 10% sample of events."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return sketches.sample_whole_keys(deliveries, DELIVERIES.keys, fraction=0.1)
