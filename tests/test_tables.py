"""Tests that table writes are non-destructive, atomic and idempotent."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import length

import solerow
from solerow import ChangeLog, DestinationError, SchemaError, VerificationError
from solerow.operators.batches import BatchHeaderLayout
from solerow.sources.folders import publish
from solerow.tables import content, repair, snapshots
from solerow.tables.appending import LogTable, SummingTable
from solerow.tables.by_day import DatePartitionedTable
from solerow.tables.loads import BatchTable, InsertOnlyTable
from solerow.tables.token_batches import TokenBatchTable
from tests.comparison import assert_same_rows, values
from tests.failures import get_file_stats, stopped_before_publishing

LOG = ChangeLog(
    keys=["k"], version="ver", change_id="id", logged_at="ts", deleted="deleted"
)
KEYS, ORDER = LOG.keys, LOG.order_by
HEADERS = BatchHeaderLayout("batch", "at", "producer", "token", "declared")


@pytest.fixture
def changes(table):
    """Build a change log DataFrame from (id, key, version, day of January, deleted) tuples."""

    def build(*rows):
        dated_rows = [(*row[:3], datetime(2024, 1, row[3]), row[4]) for row in rows]
        return table(
            dated_rows,
            "id BIGINT, k STRING, ver BIGINT, ts TIMESTAMP_NTZ, deleted BOOLEAN",
        )

    return build


@pytest.fixture
def log(changes):
    return changes(
        (1, "a", 1, 1, False),
        (2, "a", 2, 2, True),
        (3, None, 1, 3, False),
        (4, "b", 1, 4, None),
    )


@pytest.fixture
def source(log, tmp_path):
    publish(log, tmp_path / "log")
    return tmp_path / "log"


@pytest.fixture
def batches(table):
    """Build a DataFrame from a mapping of batch IDs to strings, with one row per character."""
    return lambda texts: table(
        [(batch_id, char) for batch_id, text in texts.items() for char in text],
        "batch INT, x STRING",
    )


class TestSnapshots:
    def test_compaction_preserves_tombstones_null_keys_and_source(
        self, spark, source, tmp_path
    ):
        stats_before = get_file_stats(source)
        first_df = solerow.compact(
            spark, source, tmp_path / "once", KEYS, ORDER, partition_by=KEYS
        )
        second_df = solerow.compact(
            spark, tmp_path / "once", tmp_path / "twice", KEYS, ORDER
        )
        assert values(first_df, "id") == [2, 3, 4]
        assert second_df.dtypes == first_df.dtypes
        assert_same_rows(second_df, first_df)
        assert (tmp_path / "once" / "k=a").is_dir()
        assert get_file_stats(source) == stats_before

    @pytest.mark.parametrize("partition_by", [["k"], ["ver", "k"]])
    def test_partitioned_snapshots_preserve_schema(
        self, spark, changes, tmp_path, partition_by
    ):
        log = changes(
            (1, "007", 1, 1, None), (2, "7", 1, 1, None), (3, None, 1, 1, None)
        )
        source_path = tmp_path / "first"
        publish(log, source_path, partition_by)
        for result_df in (
            solerow.compact(
                spark, source_path, tmp_path / "second", KEYS, ORDER, partition_by
            ),
            snapshots.upsert_snapshot(
                tmp_path / "second", log, tmp_path / "third", KEYS, ORDER
            ),
            solerow.current_view(spark, source_path, "partitioned", KEYS, ORDER),
            repair.clean_table(
                spark, source_path, tmp_path / "clean", KEYS, ORDER
            ).clean,
        ):
            assert result_df.dtypes == log.dtypes
            assert_same_rows(result_df, log)

    def test_external_partition_types_are_not_inferred(self, spark, changes, tmp_path):
        log = changes(
            (1, "007", 9, 1, None), (2, "7", 10, 1, None), (3, "7", 9, 1, None)
        )
        log.write.partitionBy("k").parquet(f"{tmp_path}/by_key")
        log.write.partitionBy("ver").parquet(f"{tmp_path}/by_ver")
        string_key_df = solerow.current_view(
            spark, tmp_path / "by_key", "v", KEYS, ORDER
        )
        assert values(string_key_df, "id") == [1, 2]
        with pytest.raises(SchemaError, match="pass a schema"):
            solerow.current_view(spark, tmp_path / "by_ver", "v", KEYS, ORDER)
        typed_df = solerow.current_view(
            spark, tmp_path / "by_ver", "v", KEYS, ORDER, log.schema
        )
        assert_same_rows(typed_df, log.filter("id < 3"))

    @pytest.mark.parametrize(
        "destination", ["log", "log/inside", "other/../log/inside", "."]
    )
    def test_rejects_unsafe_destinations(self, spark, source, tmp_path, destination):
        paths_before = sorted(tmp_path.rglob("*"))
        with pytest.raises(DestinationError):
            solerow.compact(
                spark, f"file://{source}", tmp_path / destination, KEYS, ORDER
            )
        assert sorted(tmp_path.rglob("*")) == paths_before

    def test_interrupted_compaction_leaves_no_partial_output(
        self, spark, source, tmp_path
    ):
        with stopped_before_publishing():
            solerow.compact(spark, source, tmp_path / "log2", KEYS, ORDER)
        assert list(tmp_path.iterdir()) == [source]
        assert (
            solerow.compact(spark, source, tmp_path / "log2", KEYS, ORDER).count() == 3
        )

    def test_rejects_empty_string_partition_values(self, changes, tmp_path):
        with pytest.raises(Exception, match="holds empty text"):
            publish(changes((1, "", 1, 1, False)), tmp_path / "new", partition_by=KEYS)

    def test_upsert_preserves_source_snapshot(self, changes, source, tmp_path):
        stats_before = get_file_stats(source)
        updates_df = changes((5, "a", 1, 5, False), (6, "b", 2, 5, False))
        merged_df = snapshots.upsert_snapshot(
            source, updates_df, tmp_path / "new", KEYS, ORDER
        )
        assert values(merged_df, "id") == [2, 3, 6]
        assert get_file_stats(source) == stats_before
        with pytest.raises(SchemaError):
            snapshots.upsert_snapshot(
                source, updates_df.drop("ts"), tmp_path / "other", KEYS, ORDER
            )

    def test_view_filter_does_not_expose_superseded_versions(
        self, spark, changes, source
    ):
        solerow.current_view(spark, source, "state", KEYS, ORDER)
        assert values(spark.sql("SELECT id FROM state WHERE ver = 1"), "id") == [3, 4]
        changes((5, "b", 2, 5, False)).write.mode("append").parquet(str(source))
        assert values(
            solerow.current_view(spark, source, "state", KEYS, ORDER), "id"
        ) == [2, 3, 5]

    def test_trim_that_restores_deleted_record_is_not_published(
        self, spark, source, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            snapshots, "trim_history", lambda df, *_: df.filter("id != 2")
        )
        with pytest.raises(VerificationError):
            snapshots.trim_log(
                spark, source, tmp_path / "new", LOG, datetime(2024, 1, 3)
            )
        assert list(tmp_path.iterdir()) == [source]


class TestLogTable:
    @pytest.fixture
    def reopen(self, spark, log, tmp_path):
        return lambda: LogTable(spark, tmp_path, log.schema, KEYS, ORDER)

    def test_compaction_preserves_current_state(self, reopen, log, changes):
        log_table = reopen()
        log_table.append(1, log)
        log_table.compact()
        log_table.append(2, changes((5, "a", 1, 5, False), (6, "b", 2, 5, False)))
        assert values(log_table.current(), "id") == [2, 3, 6]
        assert not any("load=1" in path for path in log_table.current().inputFiles())
        log_table.compact()
        assert values(log_table.current(), "id") == [2, 3, 6]
        assert all("through=2" in path for path in log_table.current().inputFiles())
        superseded = {
            folder.path.rpartition("/")[2] for folder in log_table.superseded_folders()
        }
        assert superseded == {"through=1", "load=1", "load=2"}

    def test_resumes_without_losing_or_duplicating_loads(self, reopen, log):
        with stopped_before_publishing():
            reopen().append(1, log)
        assert reopen().rows().isEmpty()
        assert reopen().append(1, log)
        with stopped_before_publishing():
            reopen().compact()
        assert not reopen().append(1, log)
        assert_same_rows(reopen().rows(), log)

    def test_ties_resolve_to_earliest_load(self, reopen, changes):
        log_table = reopen()
        for load_no, day in [(9, 2), (10, 1), (11, 3)]:
            log_table.append(load_no, changes((1, "a", 1, day, False)))
        assert values(log_table.current(), "ts") == [datetime(2024, 1, 2)]

    def test_only_large_loads_trigger_compaction(self, reopen, changes):
        def make_changes(version, count):
            return changes(*[(i, str(i), version, 1, False) for i in range(count)])

        log_table = reopen()
        log_table.create(make_changes(1, 5000))
        for load_no, count, expected_snapshots in [(1, 1, [0]), (2, 3000, [0, 2])]:
            log_table.append(load_no, make_changes(2, count))
            log_table.compact_if_due()
            assert log_table.snapshots.numbers() == expected_snapshots
            assert log_table.current().filter("ver = 2").count() == count

    def test_rejects_out_of_order_load(self, reopen, log):
        reopen().append(5, log)
        with pytest.raises(DestinationError, match="too late"):
            reopen().append(4, log)

    def test_view_includes_appends_after_refresh(
        self, spark, reopen, log, changes, tmp_path
    ):
        log_table = reopen()
        log_table.append(0, log)
        log_table.refresh_view("state")
        log_table.append(1, changes((5, "b", 2, 5, False)))
        stats_before = get_file_stats(tmp_path)
        assert values(spark.table("state"), "id") == [2, 3, 4]
        log_table.refresh_view("state")
        assert values(spark.table("state"), "id") == [2, 3, 5]
        assert get_file_stats(tmp_path) == stats_before


class TestDailyTable:
    def test_upsert_rewrites_only_changed_partitions(
        self, spark, log, changes, tmp_path
    ):
        target = DatePartitionedTable(spark, tmp_path, log.schema, "ts")
        target.create(log)
        partition_stats = get_file_stats(target.folders()["2024-01-03"])
        moved_and_stale_df = changes((5, "b", 2, 5, False), (6, None, 0, 5, False))
        with stopped_before_publishing():
            target.upsert(moved_and_stale_df, KEYS, ORDER)
        assert_same_rows(target.read(), log)

        report_df = target.upsert(moved_and_stale_df, KEYS, ORDER)
        assert values(report_df.filter("rewritten"), "day") == [
            date(2024, 1, n) for n in (1, 4, 5)
        ]
        assert values(target.read(), "id") == [2, 3, 5]
        assert sorted(target.folders()) == ["2024-01-02", "2024-01-03", "2024-01-05"]
        assert get_file_stats(target.folders()["2024-01-03"]) == partition_stats
        assert len(target.superseded_folders()) == 2

        stats_before_rerun = get_file_stats(tmp_path)
        assert (
            target.upsert(moved_and_stale_df, KEYS, ORDER).filter("rewritten").isEmpty()
        )
        assert get_file_stats(tmp_path) == stats_before_rerun

    def test_deduplicate_rewrites_only_partitions_with_duplicates(
        self, spark, log, tmp_path
    ):
        target = DatePartitionedTable(spark, tmp_path, log.schema, "ts")
        target.create(log.union(log.filter("id = 2")))
        assert values(target.deduplicate().filter("rewritten"), "day") == [
            date(2024, 1, 2)
        ]
        assert_same_rows(target.read(), log)
        assert len(target.superseded_folders()) == 1


class TestLoads:
    def test_keys_are_inserted_and_aggregated_exactly_once(
        self, spark, log, changes, tmp_path
    ):
        def count_by_version(df):
            return df.groupBy("ver").count()

        target = InsertOnlyTable(spark, tmp_path / "rows", log.schema)
        rollup = SummingTable(
            spark, tmp_path / "rollup", count_by_version(log).schema, ["ver"]
        )
        target.create(log)
        incoming_df = changes(
            (5, None, 9, 5, False), (6, "c", 1, 5, False), (7, "c", 2, 5, False)
        )
        with stopped_before_publishing():
            target.load(incoming_df, KEYS, ORDER)
        assert values(target.load(incoming_df, KEYS, ORDER), "id") == [7]
        with stopped_before_publishing("load=1"):
            target.feed(rollup, count_by_version)
        assert target.load(incoming_df, KEYS, ORDER).isEmpty()
        rollup.compact()
        target.feed(rollup, count_by_version)
        assert values(target.read(), "id") == [1, 2, 3, 4, 7]
        assert_same_rows(rollup.current(), [(1, 3), (2, 2)])

    def test_partially_overlapping_batches_are_retained(self, batches):
        deduped_df = solerow.drop_replayed_batches(
            batches({1: "aab", 2: "aba", 3: "ab"}), "batch"
        )
        assert_same_rows(deduped_df, batches({1: "aab", 3: "ab"}))

    def test_deduplicates_batches_across_loads(self, spark, batches, tmp_path):
        first_df = batches({5: "aab", 6: "aba"})
        second_df = batches({1: "baa", 5: "aab", 7: "abb"})
        target = BatchTable(spark, tmp_path, first_df.schema, "batch")
        with stopped_before_publishing():
            target.load(first_df)
        for df in (first_df, second_df, second_df):
            target.load(df)
        assert_same_rows(target.read(), batches({5: "aab", 7: "abb"}))
        ledger_df = target.ledger().select("batch", "replay_of")
        assert_same_rows(ledger_df, [(1, 5), (5, None), (6, 5), (7, None)])

    def test_deduplicates_by_retry_token_across_loads(
        self, spark, table, batches, tmp_path
    ):
        rows_df = batches({1: "a", 2: "ab", 3: "xy", 4: "z"})
        headers_df = table(
            [(1, 10, None, "t", 2), (2, 20, None, "t", 2), (3, 5, None, "t", 2)],
            "batch INT, at INT, producer INT, token STRING, declared INT",
        )
        target = TokenBatchTable(
            spark, tmp_path, rows_df.schema, headers_df.schema, HEADERS
        )
        target.load(headers_df.filter("batch < 3"), rows_df.filter("batch < 3"))
        target.load(headers_df, rows_df)
        assert_same_rows(target.read(), batches({2: "ab"}))
        assert_same_rows(
            target.quarantine(), [(1, "a", "incomplete"), (4, "z", "orphan")]
        )
        assert_same_rows(
            target.ledger().select("batch", "verdict", "retry_of"),
            [
                (1, "incomplete", None),
                (2, "loaded", None),
                (3, "retry", 2),
                (4, "orphan", None),
            ],
        )


def test_small_load_prefilters_keys_of_large_table(
    spark, log, changes, tmp_path, monkeypatch
):
    monkeypatch.setattr("solerow.tables.loads.MIN_FILTERED_BYTES", 0)
    target = InsertOnlyTable(spark, tmp_path, log.schema)
    target.create(log)
    incoming_df = changes(
        (5, "a", 9, 5, None), (6, None, 9, 5, None), (7, "c", 1, 5, None)
    )
    assert values(target.load(incoming_df, KEYS, ORDER), "id") == [7]


class TestRepair:
    def test_clean_table_is_idempotent(self, spark, log, tmp_path):
        duplicated_df = publish(log.union(log), tmp_path / "dirty")
        stats_before = get_file_stats(tmp_path / "dirty")
        first_run = repair.clean_table(
            spark, tmp_path / "dirty", tmp_path / "once", KEYS, ["id"]
        )
        rerun = repair.clean_table(
            spark, tmp_path / "once/clean", tmp_path / "twice", KEYS, ["id"]
        )
        assert_same_rows(first_run.clean.union(first_run.archive), duplicated_df)
        assert values(rerun.clean, "id") == [1, 3, 4]
        assert rerun.archive.isEmpty()
        assert get_file_stats(tmp_path / "dirty") == stats_before

    def test_verification_detects_duplicate_keys_and_missing_rows(self, log):
        with pytest.raises(VerificationError, match="4 rows for 3 keys"):
            repair.verify_cleaned(log, repair.CleanedTable(log, log.limit(0)), KEYS)
        with pytest.raises(VerificationError, match="3 clean and 0 archived rows of 4"):
            repair.verify_cleaned(
                log, repair.CleanedTable(log.filter("id > 1"), log.limit(0)), KEYS
            )


class TestContent:
    def test_content_is_deduplicated_and_restored(self, spark, log, tmp_path):
        content.store_content_once(log, "k", tmp_path / "store")
        assert values(spark.read.parquet(str(tmp_path / "store/content")), "k") == [
            "a",
            "b",
        ]
        restored_df = content.restore_content(spark, tmp_path / "store")
        assert_same_rows(restored_df.select(*log.columns), log)

    def test_fingerprint_collision_prevents_publishing(
        self, log, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(content, "text_fingerprint", length)
        with pytest.raises(VerificationError):
            content.store_content_once(log, "k", tmp_path / "store")
        assert not list(tmp_path.iterdir())
