"""Reports that produce correct results from inputs containing duplicates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from solerow.operators import counting, signed, survivors
from solerow.plans.roles import DELIVERIES, SESSIONS
from solerow.sources.catalog import read_table

# Grains of the tenant/day cube, indexed by grouping id.
GRAINS = ["tenant_day", "tenant", "day", "all"]


def latest_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest event per user and type, then count events and sum their values by type."""
    value = col("value")
    events = read_table(spark, data_dir, "events")
    sanitized = events.withColumn("value", when(F.abs(value) < math.inf, value))
    return (
        survivors.keep_latest(
            sanitized, ["user_id", "event_type"], ["ts", "event_id", "value"]
        )
        .groupBy("event_type")
        .agg(
            count("*").alias("n_keys"),
            F.sum(F.round(value * 100).cast("long")).alias("cents"),
        )
    )


def daily_totals_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event counts and amounts per tenant, before and after deduplication."""
    deliveries = read_table(spark, data_dir, "deliveries")
    with_day = deliveries.withColumn("event_day", to_date("event_ts"))
    return counting.compute_deduplicated_totals(
        with_day, DELIVERIES, ["tenant_id", "event_day"], "amount"
    )


def totals_by_latest_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by each tenant's latest tier, deduplicating both input tables."""
    return counting.compute_totals_by_latest_attribute(
        read_table(spark, data_dir, "deliveries"),
        DELIVERIES,
        "amount",
        read_table(spark, data_dir, "tenant_loads"),
        on="tenant_id",
        order_by=["load_no"],
        attribute="tier",
    ).withColumnRenamed("n_keys", "n_tenants")


def signed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the signed session log per tenant and count unbalanced sessions."""
    sessions = read_table(spark, data_dir, "session_states")
    totals = signed.signed_totals(
        sessions, SESSIONS, ["tenant_id"], ["page_views", "active_secs"]
    )
    return totals.withColumnRenamed("net_keys", "net_sessions")


def distinct_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user and event counts at each grain of the tenant/day cube."""
    dimensions = ["tenant_id", "received_day"]
    measures = {"n_users": "user_id", "n_events": "event_uid"}
    cube = counting.count_distinct_cube(
        _deliveries_with_received_day(spark, data_dir), dimensions, measures
    )
    return cube.select(
        lit(GRAINS)[col("grouping_id")].alias("grain"), *dimensions, *measures
    )


def distinct_users_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day and cumulative distinct users, plus first-time users."""
    deliveries = _deliveries_with_received_day(spark, data_dir)
    counts = counting.count_distinct_over_time(
        deliveries, ["user_id"], "received_day", window_days=7
    )
    return counts.withColumnRenamed("n_window", "n_week")


def _deliveries_with_received_day(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = read_table(spark, data_dir, "deliveries")
    return deliveries.withColumn("received_day", to_date("received_ts"))
