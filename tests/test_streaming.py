"""Tests for streaming jobs: state recovery, expiry, late rows, and micro-batch failures."""

import os
import time
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import solerow
from solerow import ChangeLog, DestinationError, Feed
from solerow.plans import records, streams
from solerow.plans.registry import get_reference_sql
from solerow.sources.catalog import read_table
from solerow.streaming import changes
from solerow.streaming.arrivals import FirstArrivalDedup, DuplicateRateMonitor
from solerow.streaming.bounded import TtlDedup, WatermarkDedup
from solerow.streaming.job import AppendModeJob, UpdateModeJob, CompleteModeJob
from solerow.streaming.replay import DEFAULT_CHUNKS, replay
from solerow.tables import keyed
from tests.awkward_tables import to_arrow_table
from tests.comparison import assert_matches_sql, assert_same_rows, values
from tests.failures import get_file_stats, stopped_before_publishing

SCHEMA = """
    id BIGINT, k STRING, received TIMESTAMP_NTZ, happened TIMESTAMP_NTZ,
    ver BIGINT, amount BIGINT, deleted BOOLEAN
"""
FEED = Feed(keys=["k"], received_at="received", delivery_id="id")
LOG = ChangeLog(
    keys=["k"], version="ver", change_id="id", logged_at="received", deleted="deleted"
)
START = datetime(1970, 1, 1)
TEN_MINUTES = timedelta(minutes=10)


def make_row(row_id, key, received=0, happened=0, ver=1, amount=1, deleted=None):
    timestamps = [
        None if offset is None else START + timedelta(minutes=offset)
        for offset in (received, happened)
    ]
    return (row_id, key, *timestamps, ver, amount, deleted)


class FileStreamHarness:
    """Run jobs against a file source, rebuilding the job on each run to simulate a restart."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.files = root / "inbox"
        self.folder = root / "job"
        self.files.mkdir()

    def deliver(self, *rows):
        file_name = f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(list(rows), SCHEMA), self.files / file_name)
        return self

    def run(self, make_job):
        job = make_job(
            self.spark.readStream.schema(SCHEMA).parquet(str(self.files)), self.folder
        )
        job.run(state_partitions=2)
        return job

    def rows_read(self, make_job):
        """Run a job and return its total input row count across all scans of the new files."""
        job = make_job(
            self.spark.readStream.schema(SCHEMA).parquet(str(self.files)), self.folder
        )
        query = job.start(state_partitions=2, availableNow=True)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    def fail_after_publishing(self, make_job):
        """Run a job that fails after publishing its micro-batch but before Spark commits it."""

        def make_failing_job(stream, folder):
            job = make_job(stream, folder)
            original_process = job.process

            def process_then_fail(batch_df, batch_id):
                original_process(batch_df, batch_id)
                raise OSError("stopped for the test")

            job.process = process_then_fail
            return job

        with pytest.raises(Exception, match="stopped for the test"):
            self.run(make_failing_job)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("split_keys")
    return request.getfixturevalue(request.param)


def test_each_event_is_emitted_once(spark, data_dir):
    deliveries = set(read_table(spark, data_dir, "deliveries").collect())
    emitted = streams.stream_dedup(spark, data_dir).collect()
    assert set(emitted) <= deliveries
    assert_same_rows(
        [row.event_uid for row in emitted], {row.event_uid for row in deliveries}
    )


def test_events_within_watermark_are_emitted(spark, data_dir):
    deliveries = read_table(spark, data_dir, "deliveries").filter(
        "event_ts <= received_ts"
    )
    valid_rows = deliveries.orderBy("received_ts").collect()
    on_time_ids, max_event_ts = set(), datetime.min
    for _, group in groupby(valid_rows, key=lambda row: row.received_ts):
        group_rows = list(group)
        max_event_ts = max(max_event_ts, *(row.event_ts for row in group_rows))
        on_time_ids |= {
            row.event_uid
            for row in group_rows
            if max_event_ts - row.event_ts < TEN_MINUTES
        }

    emitted = (
        streams.stream_dedup_within_delay(spark, data_dir).orderBy("event_ts").collect()
    )
    timestamps_by_id = defaultdict(list)
    for row in emitted:
        timestamps_by_id[row.event_uid].append(row.event_ts)
    assert set(emitted) <= set(valid_rows)
    assert on_time_ids <= timestamps_by_id.keys()
    assert all(
        b - a >= TEN_MINUTES
        for timestamps in timestamps_by_id.values()
        for a, b in pairwise(timestamps)
    )


@pytest.mark.parametrize("salts", [1, 4])
def test_watermark_evicts_keys_and_reports_invalid_and_late_rows(inbox, salts):
    def make_job(stream, folder):
        return WatermarkDedup(stream, folder, FEED, "happened", TEN_MINUTES, salts)

    future_ts_row = make_row(2, "x", 1, happened=999)
    null_ts_row = make_row(3, "y", 1, happened=None)
    inbox.deliver(make_row(1, "a", 0, happened=0), future_ts_row, null_ts_row).run(
        make_job
    )
    inbox.deliver(
        make_row(4, "a", 6, happened=6), make_row(5, "c", 60, happened=60)
    ).run(make_job)
    inbox.deliver(make_row(6, "d", 61, happened=61)).run(make_job)
    late_row = make_row(7, "z", 62, happened=2)
    evicted_key_row = make_row(8, "a", 62, happened=62)
    job = inbox.deliver(late_row, evicted_key_row).run(make_job)
    assert values(job.result(), "id") == [1, 5, 6, 8]
    assert values(job.quarantine(), "id") == [2, 3]
    assert_same_rows(job.late_report(), [(0, 0), (1, 0), (2, 0), (3, 1)])


def test_ttl_dedup_expires_keys_by_arrival_time(spark, inbox):
    def make_job(stream, folder):
        return TtlDedup(stream, folder, FEED, TEN_MINUTES)

    inbox.deliver(make_row(1, "a", 0), make_row(2, "b", 1), make_row(3, "a", 6)).run(
        make_job
    )
    inbox.deliver().run(make_job)
    with stopped_before_publishing("remembered/batch=2"):
        inbox.deliver(
            make_row(4, "a", 9), make_row(5, "a", 10), make_row(6, "a", 19)
        ).run(make_job)
    job = inbox.run(make_job)
    assert values(job.result(), "id") == [1, 2, 5]
    assert values(job.remembered[2].read(), "id") == [5]
    assert [folder.path for folder in job.superseded_folders()] == [
        job.remembered[0].path
    ]


def expiring_dedup(stream, folder):
    return TtlDedup(stream, folder, FEED, TEN_MINUTES)


def make_rows_per_minute(start, end):
    return [
        make_row(minute, f"key {minute % 7}", minute) for minute in range(start, end)
    ]


def test_ttl_dedup_limits_scans_of_micro_batch_spanning_multiple_ttls(inbox):
    assert (
        0
        < inbox.deliver(*make_rows_per_minute(0, 50)).rows_read(expiring_dedup)
        <= 3 * 50
    )
    assert (
        0
        < inbox.deliver(*make_rows_per_minute(50, 100)).rows_read(expiring_dedup)
        <= 4 * 50
    )


@pytest.mark.parametrize(
    "range_bytes", [keyed.RANGE_BYTES, 500], ids=["one_folder", "in_ranges"]
)
def test_ttl_dedup_skips_key_filter_for_small_state(inbox, monkeypatch, range_bytes):
    monkeypatch.setattr(keyed, "RANGE_BYTES", range_bytes)
    inbox.deliver(make_row(-1, "key 7"), make_row(-2, None), make_row(-3, "other")).run(
        expiring_dedup
    )
    rows = [
        make_row(row_id, f"key {row_id}" if row_id else None, 1)
        for row_id in range(5_000)
    ]
    assert 0 < inbox.deliver(*rows).rows_read(expiring_dedup) <= 3 * len(rows)
    emitted_ids = values(inbox.run(expiring_dedup).result(), "id")
    assert emitted_ids == [
        row_id for row_id in range(-3, 5_000) if row_id not in (0, 7)
    ]


def test_ttl_dedup_stores_only_unexpired_keys(inbox):
    inbox.deliver(
        make_row(1, "a", 0),
        make_row(2, "b", 20),
        make_row(3, None, 21),
        make_row(4, "a", 30),
    )
    assert values(inbox.run(expiring_dedup).remembered[0].read(), "id") == [3, 4]
    job = inbox.deliver(
        make_row(5, "b", 30), make_row(6, None, 30), make_row(7, "a", 30)
    ).run(expiring_dedup)
    assert values(job.result(), "id") == [1, 2, 3, 4, 5]


def test_ttl_dedup_drops_out_of_order_duplicates(inbox):
    inbox.deliver(make_row(1, "a", 0), make_row(2, "b", 0), make_row(3, "c", 30)).run(
        expiring_dedup
    )
    job = inbox.deliver(
        make_row(4, "a", 9), make_row(5, "b", 10), make_row(6, "d", 31)
    ).run(expiring_dedup)
    assert values(job.result(), "id") == [1, 2, 3, 5, 6]


@pytest.mark.parametrize("with_hot_key", [False, True])
def test_ttl_dedup_handles_null_keys_duplicate_ids_and_null_timestamps(
    inbox, request, with_hot_key
):
    if with_hot_key:
        request.getfixturevalue("split_keys")
    null_key_rows = [make_row(minute, None, minute) for minute in range(50)]
    duplicate_row = make_row(100, "", 20)
    null_id_row = make_row(None, "a", 20)
    null_ts_row = make_row(101, "b", None)
    inbox.deliver(
        *null_key_rows[:25], duplicate_row, duplicate_row, null_id_row, null_ts_row
    ).run(expiring_dedup)
    inbox.deliver().run(expiring_dedup)
    later_rows = [
        make_row(102, "", 29),
        make_row(103, "", 30),
        make_row(104, "a", 25),
        make_row(105, "b", 25),
    ]
    job = inbox.deliver(*null_key_rows[25:], *later_rows).run(expiring_dedup)
    assert values(job.result(), "id") == [
        0,
        10,
        20,
        30,
        40,
        100,
        100,
        101,
        103,
        104,
        105,
    ]


def test_first_arrival_dedup_is_idempotent_on_micro_batch_replay(inbox, table):
    def make_job(stream, folder):
        return FirstArrivalDedup(
            stream, folder, FEED, history=table([(None,), ("old",)], "k STRING")
        )

    inbox.deliver(
        make_row(1, "a", 5), make_row(2, "a", 4), make_row(2, "a", 4), make_row(3, None)
    )
    inbox.fail_after_publishing(make_job)
    inbox.run(make_job)
    job = inbox.deliver(
        make_row(4, "a", 6), make_row(5, "old", 6), make_row(6, "b", 6)
    ).run(make_job)
    assert values(job.result(), "id") == [2, 6]


def test_replayed_micro_batch_is_not_counted_as_duplicates(inbox):
    def make_job(stream, folder):
        return DuplicateRateMonitor(stream, folder, FEED, storm_percent=50)

    inbox.deliver(make_row(1, "a", 0), make_row(2, "a", 59)).run(make_job)
    inbox.deliver(
        make_row(3, "a", 60), make_row(4, "b", 61), make_row(5, "b", 62)
    ).fail_after_publishing(make_job)
    second_hour = START + timedelta(hours=1)
    assert_same_rows(
        inbox.run(make_job).result(), [(START, 2, 1, False), (second_hour, 3, 2, True)]
    )


def test_stale_row_does_not_replace_latest(inbox):
    def make_job(stream, folder):
        return UpdateModeJob(
            solerow.stream_latest(stream, ["k"], LOG.order_by), folder, ["k"]
        )

    inbox.deliver(make_row(1, "a", ver=5), make_row(2, None, ver=None)).run(make_job)
    with stopped_before_publishing():
        inbox.deliver(make_row(3, "a", ver=4), make_row(4, None, ver=1)).run(make_job)
    assert values(inbox.run(make_job).result(), "id") == [1, 4]


def test_complete_mode_retains_groups_absent_from_micro_batch(inbox):
    def make_job(stream, folder):
        counts = solerow.stream_dedup(stream, ["id"]).groupBy("k").count()
        return CompleteModeJob(counts, folder, ["k"])

    inbox.deliver(make_row(1, "a"), make_row(2, None)).run(make_job)
    job = inbox.deliver(make_row(2, None), make_row(3, None)).run(make_job)
    assert_same_rows(job.result(), [("a", 1), (None, 2)])


def test_upsert_target_stays_readable_after_failures(inbox, table):
    snapshot = table([make_row(1, "a", ver=2), make_row(2, "b", ver=2)], SCHEMA)

    def make_job(stream, folder):
        return changes.UpsertJob(stream, folder, LOG, snapshot)

    initial_job = inbox.run(make_job)
    with stopped_before_publishing():
        inbox.deliver(make_row(3, "a", ver=3, deleted=True), make_row(4, "c")).run(
            make_job
        )
    assert values(initial_job.result(), "id") == [1, 2]
    inbox.fail_after_publishing(make_job)
    published_stats = get_file_stats(inbox.folder / "table")
    inbox.run(make_job)
    assert get_file_stats(inbox.folder / "table") == published_stats
    assert values(
        inbox.deliver(make_row(5, "a", ver=1)).run(make_job).result(), "id"
    ) == [2, 4]


def test_no_op_update_supersedes_older_versions(inbox, monkeypatch):
    monkeypatch.setattr(changes, "MIN_STATE_LOADS", 2)

    def make_job(stream, folder):
        return changes.ChangeDetectionJob(stream, folder, LOG, ["amount"])

    inbox.deliver(make_row(1, "a", ver=1)).run(make_job)
    inbox.deliver(
        make_row(2, "a", ver=3, deleted=False), make_row(3, "b")
    ).fail_after_publishing(make_job)
    inbox.run(make_job)
    harness = inbox.deliver(
        make_row(3, "b"),
        make_row(4, "a", ver=2, amount=7),
        make_row(5, "a", ver=4, amount=8),
    )
    assert values(harness.run(make_job).result(), "id") == [1, 3, 5]


def test_live_totals_retract_superseded_rows(inbox, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(changes, "MIN_STATE_LOADS", 2)

    def make_job(stream, folder):
        return changes.LiveTotalsJob(stream, folder, LOG, ["ver"], "amount")

    inbox.deliver(
        make_row(1, "a", ver=2, amount=5), make_row(2, "b", ver=2, amount=6)
    ).run(make_job)
    with stopped_before_publishing("totals/batch=1"):
        inbox.deliver(make_row(3, "a", ver=3, amount=7), make_row(4, "b", ver=1)).run(
            make_job
        )
    assert_same_rows(inbox.run(make_job).result(), [(2, 1, 6), (3, 1, 7)])
    job = inbox.deliver(
        make_row(3, "a", ver=3, amount=7), make_row(5, "b", ver=4, deleted=True)
    ).run(make_job)
    assert_same_rows(job.result(), [(3, 1, 7)])


def test_ingest_reads_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    # Synthetic input files, with one line intentionally truncated.
    (landing_dir / "one.jsonl").write_text(
        '{"change_id":1,"record_key":"a","ver":2}\n\n{"change_id"\n'
    )
    records.ingest_change_files(spark, landing_dir, job_dir)
    (landing_dir / "two.jsonl").write_text(
        '{"change_id":2,"record_key":"a","ver":1}\n{"change_id":3,"record_key":"b"}\n'
    )
    for _ in range(2):
        job = records.ingest_change_files(spark, landing_dir, job_dir)
        assert values(job.result(), "change_id") == [1, 3]
        [rejected_row] = job.quarantine().collect()
        assert rejected_row == (
            "one.jsonl",
            '{"change_id"',
            "not one strict JSON object",
        )


def test_replay_resumes_after_failure_and_is_idempotent(spark, awkward_dir, tmp_path):
    with stopped_before_publishing("report/batch=1"):
        streams.stream_repeat_monitor(spark, awkward_dir, tmp_path)
    for _ in range(2):
        report = streams.stream_repeat_monitor(spark, awkward_dir, tmp_path)
        assert_matches_sql(
            report, get_reference_sql()["stream_repeat_monitor"], awkward_dir
        )


def test_replay_runs_multiple_micro_batches_and_removes_staged_files(
    spark, awkward_dir, tmp_path
):
    streams.stream_latest(spark, awkward_dir, tmp_path)
    assert len(list(tmp_path.glob("updates/batch=*"))) == DEFAULT_CHUNKS
    assert not get_file_stats(tmp_path / "replay/copies")


def test_processing_time_job_stays_active_across_micro_batches(spark, inbox):
    reader = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
    job = FirstArrivalDedup(reader.parquet(str(inbox.files)), inbox.folder, FEED)
    inbox.deliver(make_row(1, "a")).deliver(make_row(1, "a"), make_row(2, "b")).deliver(
        make_row(2, "b")
    )
    query = job.start(state_partitions=2, processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.output.numbers() == [0, 1, 2]
    assert values(job.result(), "id") == [1, 2]


def test_job_preserves_session_config(spark, inbox):
    conf_before = spark.conf.getAll
    inbox.deliver(make_row(1, "a")).run(AppendModeJob)
    assert spark.conf.getAll == conf_before


def test_salt_count_can_change_between_restarts(inbox):
    for n_salts in (1, 8, 1):
        inbox.deliver(
            *[make_row(n_salts, "hot", amount=amount) for amount in range(50)],
            make_row(n_salts, "b"),
        )
        job = inbox.run(
            lambda stream, folder: AppendModeJob(
                solerow.stream_dedup(stream, ["k"], n_salts), folder
            )
        )
    assert values(job.result(), "k") == ["b", "hot"]


@pytest.mark.usefixtures("split_keys")
def test_skewed_replay_resumes_after_shuffle_partitions_change(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    with stopped_before_publishing("report/batch=1"):
        streams.stream_hourly_totals(spark, awkward_dir, tmp_path)
    configure("spark.sql.shuffle.partitions", 8)
    report = streams.stream_hourly_totals(spark, awkward_dir, tmp_path)
    assert_matches_sql(report, get_reference_sql()["stream_hourly_totals"], awkward_dir)
    assert len(list(tmp_path.glob("report/batch=*"))) == DEFAULT_CHUNKS


def test_existing_destination_rejects_different_input(
    spark, awkward_dir, sample_dir, tmp_path
):
    streams.stream_latest(spark, awkward_dir, tmp_path)
    with pytest.raises(DestinationError, match="other rows"):
        streams.stream_latest(spark, sample_dir, tmp_path)


def test_ingest_reads_old_files_and_quarantines_hidden_files(spark, tmp_path, caplog):
    landing_dir = tmp_path / "the landing"
    job_dir = tmp_path / "job"
    (landing_dir / "sub").mkdir(parents=True)
    # Synthetic input files.
    (landing_dir / "new.jsonl").write_text('{"change_id":1,"record_key":"a"}\n')
    records.ingest_change_files(spark, landing_dir, job_dir)
    old_file = landing_dir / "sub/100% old+.jsonl"
    hidden_file = landing_dir / "sub/_c.jsonl"
    old_file.write_text('{"change_id":2,"record_key":"b"}\n[]\n')
    os.utime(old_file, (0, 0))
    hidden_file.write_text('{"change_id":3,"record_key":"c"}\n')
    job = records.ingest_change_files(spark, landing_dir, job_dir)
    assert values(job.result(), "change_id") == [1, 2]
    assert values(job.quarantine(), "file_name") == [
        "sub/100% old+.jsonl",
        "sub/_c.jsonl",
    ]
    assert "sub/_c.jsonl is not read" in caplog.text


def test_long_running_watermark_job_reports_late_rows(spark, inbox):
    stream = spark.readStream.schema(SCHEMA).parquet(str(inbox.files))
    job = WatermarkDedup(stream, inbox.folder, FEED, "happened", TEN_MINUTES)
    for row_id in (1, 2):
        inbox.deliver(make_row(row_id, str(row_id), 60, happened=60))
        job.run(state_partitions=2)
    inbox.deliver(make_row(3, "late", 61, happened=2))
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        deadline = time.monotonic() + 30
        while 2 not in job.late and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert_same_rows(job.late_report(), [(0, 0), (1, 0), (2, 1)])


@pytest.mark.parametrize(
    ("job", "state", "expected"),
    [
        (
            lambda *args: changes.ChangeDetectionJob(*args, LOG, ["amount"]),
            "state",
            20_001,
        ),
        (
            lambda *args: changes.LiveTotalsJob(*args, LOG, ["id"], "amount"),
            "state",
            20_000,
        ),
        (lambda *args: TtlDedup(*args, FEED, TEN_MINUTES), "remembered", 20_000),
    ],
    ids=["real_changes", "live_totals", "expiring"],
)
def test_small_micro_batch_reads_and_writes_small_fraction_of_state(
    inbox, monkeypatch, job, state, expected
):
    monkeypatch.setattr(keyed, "RANGE_BYTES", 8_000)
    inbox.deliver(*[make_row(row_id, f"key {row_id}") for row_id in range(20_000)]).run(
        job
    )
    stats_before = get_file_stats(inbox.folder / state)
    scanned_folders = []
    read_folders = keyed.read_folders

    def spy(spark, folders, schema):
        scanned_folders.extend(folders)
        return read_folders(spark, folders, schema)

    monkeypatch.setattr(keyed, "read_folders", spy)
    completed_job = inbox.deliver(
        make_row(20_000, "key 7", received=1, ver=2, amount=5)
    ).run(job)
    stats_after = get_file_stats(inbox.folder / state)
    state_bytes = sum(size for size, _ in stats_before.values())
    assert completed_job.result().count() == expected
    assert stats_before.items() <= stats_after.items()
    assert sum(size for size, _ in stats_after.values()) < 1.1 * state_bytes
    assert 0 < sum(folder.size() for folder in scanned_folders) < 0.1 * state_bytes
