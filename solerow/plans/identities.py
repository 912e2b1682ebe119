"""Identity resolution jobs that match and merge accounts belonging to the same person."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from solerow.functions.text import phone_key, text_key, null_if_blank
from solerow.functions.times import timestamp_ntz_lit
from solerow.operators import clusters, matching, merging, redirects, survivors
from solerow.plans.roles import DELIVERIES, MERGE_ORDER
from solerow.sources.catalog import read_table
from solerow.sources.folders import Folder, Location, staged, write_parquet
from solerow.sources.workspace import new_work_folder
from solerow.tables.persons import PersonRegistry

ORIGINS_BY_PRIORITY = ["billing", "signup", "import"]
PROFILE_FIELDS = ["full_name", "phone", "city"]
PROFILE_ORDER = ["updated_ts", "user_id"]
INCREMENTAL_LOAD_STARTS = [datetime(2023, 10, 1), datetime(2024, 1, 1)]


def dedup_normalized_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest profile per email, ignoring case, surrounding spaces and Unicode form."""
    profiles = _profiles_with_email_key(spark, data_dir)
    latest = matching.keep_latest_by_match_key(
        profiles, "email_key", "user_id", PROFILE_ORDER
    )
    return latest.withColumnRenamed("n_rows", "n_profiles")


def merge_profiles_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge profiles that share an email, taking each field from the highest-priority source."""
    profiles = _profiles_with_email_key(spark, data_dir).withColumns(
        {
            "trust": merging.source_priority(col("origin"), ORIGINS_BY_PRIORITY),
            **{field: null_if_blank(col(field)) for field in PROFILE_FIELDS},
        }
    )
    merged = merging.merge_by_priority(
        profiles, "email_key", "user_id", ["trust", *PROFILE_ORDER], PROFILE_FIELDS
    )
    return merged.withColumnRenamed("n_rows", "n_profiles")


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles that are transitively linked by shared emails or phone numbers."""
    profiles = _profiles_with_email_key(spark, data_dir)
    with_match_keys = profiles.withColumn("phone_key", phone_key(col("phone")))
    return clusters.cluster_by_any_key(
        with_match_keys, "user_id", ["email_key", "phone_key"]
    )


def maintain_person_ids(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Register profiles in three incremental loads; person ids change only when persons merge."""
    folder = folder or new_work_folder(spark, "persons")
    profiles = _profiles_with_email_key(spark, data_dir)
    profiles = profiles.withColumn("phone_key", phone_key(col("phone")))
    since_load_2, since_load_3 = (
        col("updated_ts") >= timestamp_ntz_lit(start)
        for start in INCREMENTAL_LOAD_STARTS
    )
    profile_load_no = when(since_load_3, 3).when(since_load_2, 2).otherwise(1)
    registry = PersonRegistry(spark, folder, "user_id", ["email_key", "phone_key"])
    for load_no in (1, 2, 3):
        registry.register(load_no, profiles.filter(profile_load_no == load_no))
    return registry.read().select("user_id", "load_no", "first_person_id", "person_id")


def dedup_unordered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate merged id pairs regardless of order, and report pairs seen in both directions."""
    merges = read_table(spark, data_dir, "user_merges")
    pairs = matching.dedup_unordered_pairs(
        merges, "from_user_id", "to_user_id", "merge_id", MERGE_ORDER
    )
    return pairs.withColumnRenamed("first_id", "first_merge_id")


def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired user id to its final surviving id, and flag ids affected by cycles."""
    return _resolved_merges(spark, data_dir).withColumnRenamed("retired_id", "user_id")


def repoint_to_survivors(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Remap each event's user id to the surviving id.

    The ``events`` table is published together with ``unresolved``, which lists the ids affected by
    cycles. Those ids stay unchanged until the merges are corrected.
    """
    folder = Folder(spark, folder or new_work_folder(spark, "repointed-events"))
    resolved = _resolved_merges(spark, data_dir)
    deliveries = read_table(spark, data_dir, "deliveries")
    events = survivors.keep_first(
        deliveries, DELIVERIES.keys, DELIVERIES.arrival
    ).select(
        "delivery_id", "event_uid", col("user_id").alias("original_user_id"), "user_id"
    )
    remapped = redirects.remap_to_survivors(
        events, "user_id", resolved, spread_by=["delivery_id"], resembles=deliveries
    )
    with staged(folder) as staging_dir:
        write_parquet(remapped, staging_dir / "events")
        write_parquet(
            resolved.filter("is_cyclic").select("retired_id"),
            staging_dir / "unresolved",
        )
    return (folder / "events").read(remapped.schema)


def _profiles_with_email_key(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_table(spark, data_dir, "user_profiles")
    return profiles.withColumn("email_key", text_key(col("email")))


def _resolved_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    merges = read_table(spark, data_dir, "user_merges")
    return redirects.resolve_redirects(
        merges, "from_user_id", "to_user_id", MERGE_ORDER
    )
