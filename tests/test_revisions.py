"""Tests for tables that are corrected or completed by later loads."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from solerow import ChangeLog, Feed, NotConvergedError, VerificationError
from solerow.operators.batches import BatchHeaderLayout
from solerow.operators.fates import CleaningRules
from solerow.operators.numbering import MAX_ID, find_id_runs
from solerow.operators.signed import SignedLog
from solerow.sources.workspace import get_shared_folder
from solerow.tables.clean_events import CleanEventTable, verify_load
from solerow.tables.loads import InsertOnlyTable
from solerow.tables.persons import PersonRegistry
from solerow.tables.repair import repair_signed_log
from solerow.tables.revisable import RevisableTable
from solerow.tables.token_batches import TokenBatchTable
from tests.comparison import assert_same_rows, values
from tests.failures import get_file_stats, stopped_before_publishing

NOON = datetime(2024, 1, 1, 12)


class TestTokenBatches:
    @pytest.fixture
    def load(self, spark, table, tmp_path):
        """Load headers (batch, token, size) and per-batch rows into a newly opened table."""

        def load_batches(headers=(), rows=None, load_no=None):
            headers = table(
                [(batch, NOON, None, *rest) for batch, *rest in headers],
                "batch INT, at TIMESTAMP_NTZ, producer INT, token STRING, declared INT",
            )
            batch_rows = [
                (batch, x) for batch, text in (rows or {}).items() for x in text
            ]
            rows = table(batch_rows, "batch INT, x STRING")
            layout = BatchHeaderLayout("batch", "at", "producer", "token", "declared")
            batch_table = TokenBatchTable(
                spark, tmp_path, rows.schema, headers.schema, layout
            )
            batch_table.load(headers, rows, load_no)
            return batch_table

        return load_batches

    def test_assembles_batches_from_out_of_order_and_partial_loads(self, load):
        batch_table = load([(1, "t", 2), (3, "v", 3)], {2: "cd", 3: "e"})
        assert_same_rows(
            batch_table.quarantine(),
            [(2, "c", "orphan"), (2, "d", "orphan"), (3, "e", "incomplete")],
        )
        assert batch_table.read().isEmpty()
        with stopped_before_publishing("/load=1"):
            load([(1, "t", 2), (2, "u", 2)], {1: "ab", 3: "fg"})
        load([(1, "t", 2), (2, "u", 2)], {1: "ab", 3: "fg"})
        batch_table = load([(4, "t", 1)], {1: "ba", 3: "efg", 4: "z"})
        assert (
            values(batch_table.read(), "x") == list("abcdefg")
            and batch_table.quarantine().isEmpty()
        )
        assert_same_rows(
            batch_table.ledger().select("batch", "n_rows", "n_loaded", "retry_of"),
            [(1, 2, 2, None), (2, 2, 2, None), (3, 3, 3, None), (4, 1, 0, 1)],
        )

    def test_numbered_loads_count_identical_chunks_and_late_rows(self, load):
        load([(1, None, 2)], {1: "a"}, load_no=0)
        assert load([(1, None, 2)], {1: "a"}, load_no=0).read().isEmpty()
        load(rows={1: "a"}, load_no=1)
        assert values(load(rows={1: "b"}, load_no=2).read(), "x") == list("aab")


def test_load_records_one_outcome_per_delivery_and_is_idempotent(
    spark, table, tmp_path
):
    feed = Feed(["k"], "received", "id")
    rules = CleaningRules(feed, "at", ["action"], timedelta(seconds=5))
    rows = [
        (1, "a", 0),
        (2, "a", 1),
        (3, "b", 5),
        (4, "c", 10),
        (5, "old", 16),
        (6, None, 99),
    ]
    deliveries = table(
        [
            (row_id, NOON, key, NOON + timedelta(seconds=offset), None)
            for row_id, key, offset in rows
        ],
        "id INT, received TIMESTAMP_NTZ, k STRING, at TIMESTAMP_NTZ, action STRING",
    )
    existing_df = table([("old",), ("old",)], "k STRING")
    events = CleanEventTable(spark, tmp_path, existing_df.schema, rules)
    events.create(existing_df)
    with stopped_before_publishing():
        events.load(deliveries)
    ledger = events.load(deliveries)
    outcomes = "added redelivered double_submit double_submit already_stored quarantined".split()
    assert_same_rows(ledger.select("id", "fate"), enumerate(outcomes, 1))
    assert values((events.loads[1] / "quarantine").read(), "reason") == ["k is null"]
    assert "added" not in values(events.load(deliveries), "fate")
    assert values(events.read(), "k") == ["a", "old", "old"]
    for invalid_ledger, added_df in [
        (ledger.filter("id > 1"), existing_df.limit(0)),
        (ledger, existing_df),
    ]:
        with pytest.raises(VerificationError):
            verify_load(deliveries, invalid_ledger, added_df, feed)


def test_person_ids_change_only_on_merge(spark, table, tmp_path):
    def register(load_no, *rows, **options):
        profiles = table(list(rows), "id INT, mail STRING, phone STRING")
        registry.register(load_no, profiles, **options)

    registry = PersonRegistry(spark, tmp_path, "id", ["mail", "phone"])
    working_tables = get_shared_folder(spark).names()
    register(1, (7, "a", None), (8, None, "a"), (9, "b", "a"))
    with pytest.raises(NotConvergedError):
        register(2, (1, "a", "x"), (2, "b", "x"), (3, None, None), max_passes=1)
    assert registry.loads.numbers() == [1]
    for _ in range(2):
        register(2, (1, "a", "x"), (2, "b", "x"), (3, None, None))
    assert_same_rows(
        registry.read().select("id", "first_person_id", "person_id"),
        [(7, 7, 7), (8, 8, 7), (9, 8, 7), (1, 7, 7), (2, 7, 7), (3, 3, 3)],
    )
    assert_same_rows(registry.retired(), [(8, 7, 2)])
    assert get_shared_folder(spark).names() == working_tables


def test_withdraw_restores_previous_versions_and_blocks_reingestion(
    spark, table, tmp_path
):
    schema = "id INT, k STRING, ver INT, day INT, deleted BOOLEAN"
    is_bad = col("day") == 2
    base_df = table([(1, "a", 1, 0, None), (2, "tie", 1, 0, None)], schema)
    rows = [
        (3, "a", 2, 2),
        (2, "tie", 1, 2),
        (4, None, 1, 2),
        (5, "b", 1, 2),
        (6, "b", 2, 3),
    ]
    changes_df = table([(*row, None) for row in rows * 2], schema)
    layout = ChangeLog(["k"], "ver", "id", "day", "deleted")
    records = RevisableTable(spark, tmp_path, changes_df.schema, layout)
    records.create(base_df, changes_df)
    records.withdraw(is_bad, base_df, changes_df)
    published_stats = get_file_stats(tmp_path)
    records.withdraw(is_bad, base_df, changes_df)
    assert get_file_stats(tmp_path) == published_stats
    assert_same_rows(
        records.corrections().select("k", "withdrawn_id", "id"),
        [("a", 3, 1), (None, 4, None)],
    )
    records.upsert(changes_df)
    assert values(records.read(), "id") == [1, 2, 6]
    assert values(records.archive(), "id") == [2, 3, 4, 5]


@pytest.mark.parametrize("last_id", [5, MAX_ID])
def test_signed_log_repair_is_idempotent(spark, table, tmp_path, last_id):
    rows = [
        (1, "a", 1, 1),
        (2, "a", 1, 1),
        (3, "a", 2, 1),
        (4, "b", 1, 1),
        (last_id, "b", 2, -1),
    ]
    schema = "id LONG, k STRING, ver INT, sign INT, x INT, at INT"
    rows = table([(*row, 7, 0) for row in rows], schema)
    log = SignedLog(["k"], "ver", "sign", "id", "at")
    log_table = InsertOnlyTable(spark, tmp_path, rows.schema)
    log_table.create(rows)
    with stopped_before_publishing():
        repair_signed_log(log_table, log, ["x"])
    corrections = repair_signed_log(log_table, log, ["x"]).drop("x")
    assert_same_rows(corrections, [("a", 1, -1, 2), ("b", 1, -1, 1), ("b", 2, 1, 1)])
    assert repair_signed_log(log_table, log, ["x"]).isEmpty()
    assert len(set(values(log_table.read(), "id"))) == log_table.read().count() == 9


def test_id_runs_cover_full_int64_range(table, split_keys):
    ids = [-MAX_ID - 1, *range(1, 200), *range(50, 150), 60, MAX_ID]
    assert_same_rows(
        find_id_runs(table(list(zip(ids)), "id LONG"), "id"),
        [
            (-MAX_ID - 1, -MAX_ID - 1, "once", 1),
            (-MAX_ID, 0, "missing", 0),
            (1, 49, "once", 49),
            (50, 149, "replayed", 201),
            (150, 199, "once", 50),
            (200, MAX_ID - 1, "missing", 0),
            (MAX_ID, MAX_ID, "once", 1),
        ],
    )
