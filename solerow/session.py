"""Helpers to create a local SparkSession and read a session's shuffle partition count."""

import os

from pyspark.sql import SparkSession


def get_local_session(
    cores: int | None = None, driver_memory: str = "8g"
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core.

    On a cluster, use your own session; the library only requires ``spark.checkpoint.dir`` be set.
    """
    cores = cores or os.cpu_count()
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("solerow")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording each expression's Python call site costs milliseconds per column.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
