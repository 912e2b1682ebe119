"""Schemas of the input tables used by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from solerow.sources.folders import Location

_RECORD_VERSION = """
    change_id BIGINT, tenant_id BIGINT, record_key STRING, ver BIGINT,
    changed_ts TIMESTAMP_NTZ, logged_ts TIMESTAMP_NTZ,
    status STRING, amount DECIMAL(12,2), note STRING, deleted BOOLEAN
"""

SCHEMAS = {
    # An at-least-once event feed with one row per delivery; redeliveries share an event_uid.
    "deliveries": """
        delivery_id BIGINT, received_ts TIMESTAMP_NTZ, event_uid STRING, event_ts TIMESTAMP_NTZ,
        tenant_id BIGINT, user_id BIGINT, event_type STRING, record_key STRING,
        amount DECIMAL(12,2), props STRING
    """,
    # Previously loaded events, with no row id or uniqueness constraint.
    "stored_events": """
        event_uid STRING, user_id BIGINT, tenant_id BIGINT, record_key STRING, event_type STRING,
        event_ts TIMESTAMP_NTZ, amount DECIMAL(12,2), props STRING
    """,
    # An append-only log of record versions, and a point-in-time snapshot of the record table.
    "record_log": _RECORD_VERSION,
    "record_snapshot": _RECORD_VERSION,
    # Raw lines from uploaded JSON Lines files.
    "landing_lines": "file_name STRING, line_no INT, raw_line STRING",
    # Session counters, updated by appending a cancel row and a new state row.
    "session_states": """
        entry_id BIGINT, logged_ts TIMESTAMP_NTZ, session_id BIGINT, ver BIGINT, row_sign INT,
        tenant_id BIGINT, page_views INT, active_secs INT
    """,
    # One header per batch insert attempt, and the sensor readings in those batches.
    "insert_batches": """
        batch_id BIGINT, received_ts TIMESTAMP_NTZ, producer_id BIGINT, retry_token STRING,
        declared_rows INT
    """,
    "batch_rows": """
        batch_id BIGINT, sensor STRING, metric STRING, read_ts TIMESTAMP_NTZ, reading DOUBLE,
        flags ARRAY<STRING>, place STRUCT<site: STRING, rack: INT>
    """,
    # User accounts, often several per person, and a log of user id merges.
    "user_profiles": """
        user_id BIGINT, origin STRING, updated_ts TIMESTAMP_NTZ,
        full_name STRING, email STRING, phone STRING, city STRING
    """,
    "user_merges": """
        merge_id BIGINT, merged_ts TIMESTAMP_NTZ, from_user_id BIGINT, to_user_id BIGINT
    """,
    # The tenant dimension, with a full snapshot appended on each reload.
    "tenant_loads": "tenant_id BIGINT, load_no INT, tenant_name STRING, tier STRING",
    # General-purpose tables: user events, text documents and order line items.
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING
    """,
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
        l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE,
        l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ
    """,
}


def table_path(data_dir: Location, name: str) -> str:
    """Return a table's Parquet path under ``data_dir``, either a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
