"""Column roles for the catalog tables, such as keys, ordering and payload columns."""

from solerow.layouts import ChangeLog, Feed
from solerow.operators.batches import BatchHeaderLayout
from solerow.operators.signed import SignedLog
from solerow.sources.json_lines import LineSchema

DELIVERIES = Feed(
    keys=["event_uid"], received_at="received_ts", delivery_id="delivery_id"
)

TENANT_EVENT_KEYS = ["tenant_id", "event_uid"]

EVENT_PAYLOAD = [
    "event_ts",
    "tenant_id",
    "user_id",
    "event_type",
    "record_key",
    "amount",
    "props",
]

RECORDS = ChangeLog(
    keys=["tenant_id", "record_key"],
    version="ver",
    change_id="change_id",
    logged_at="logged_ts",
    deleted="deleted",
)

RECORD_FIELDS = ["status", "amount", "note"]

MERGE_ORDER = ["merged_ts", "merge_id"]

SESSIONS = SignedLog(
    keys=["session_id"],
    version="ver",
    sign="row_sign",
    entry_id="entry_id",
    logged_at="logged_ts",
)

BATCHES = BatchHeaderLayout(
    batch_id="batch_id",
    received_at="received_ts",
    producer="producer_id",
    token="retry_token",
    declared_rows="declared_rows",
)

CHANGE_LINE_SCHEMA = LineSchema(
    members={
        "record_key": "STRING",
        "change_id": "BIGINT",
        "ver": "BIGINT",
        "status": "STRING",
        "cents": "BIGINT",
        "deleted": "BOOLEAN",
    },
    required=["change_id", "record_key"],
)
