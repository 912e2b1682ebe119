"""Tests for throttling and debouncing, including comparison with a row-by-row reference."""

import random
from datetime import datetime, timedelta

import pytest

from solerow.operators import throttle as throttling
from solerow.operators.sequences import debounce
from solerow.operators.throttle import throttle
from tests.comparison import assert_same_rows

SCHEMA = "id BIGINT, k STRING, ts TIMESTAMP_NTZ"
START = datetime(1969, 12, 31, 23, 0)
WAIT = timedelta(minutes=10)


def make_rows_at_minutes(*minutes):
    timestamps = [
        None if minute is None else START + timedelta(minutes=minute)
        for minute in minutes
    ]
    return [(row_id, "a", ts) for row_id, ts in enumerate(timestamps)]


def reference_throttle(rows):
    emitted, last_emitted = [], {}
    for row_id, key, ts in sorted(rows, key=lambda row: (row[2], row[0])):
        if key in last_emitted and ts - last_emitted[key][2] < WAIT:
            last_emitted[key][3] += 1
        else:
            last_emitted[key] = [row_id, key, ts, 0]
            emitted.append(last_emitted[key])
    return emitted


def test_suppressed_rows_do_not_extend_throttle_window(table):
    throttled_df = throttle(
        table(make_rows_at_minutes(0, 6, 12, 18, 22, None), SCHEMA),
        ["k"],
        "ts",
        "id",
        WAIT,
    )
    assert_same_rows(
        throttled_df.select("id", "n_suppressed"), [(0, 1), (2, 1), (4, 0), (5, 0)]
    )


@pytest.mark.usefixtures("split_keys")
@pytest.mark.parametrize(
    ("n_steps", "step"),
    [
        pytest.param(10**11, timedelta(microseconds=1), id="dense for a day"),
        pytest.param(10**6, timedelta(seconds=1), id="sparse"),
        pytest.param(10**6, timedelta(microseconds=1), id="storm within a second"),
        pytest.param(200, timedelta(minutes=1), id="ties on the boundaries"),
        pytest.param(1, timedelta(0), id="one instant"),
    ],
)
def test_throttle_matches_reference_for_hot_keys(
    table, configure, monkeypatch, n_steps, step
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    monkeypatch.setattr(throttling, "BANDS_MERGED_PER_PASS", 4)
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot", None, str(row_id % 40)]),
            START + step * rng.randrange(n_steps),
        )
        for row_id in range(9_000)
    ]
    throttled_df = throttle(table(rows, SCHEMA), ["k"], "ts", "id", WAIT)
    assert_same_rows(throttled_df, reference_throttle(rows))


def test_wait_must_be_positive(table):
    with pytest.raises(ValueError, match="positive"):
        throttle(table([], SCHEMA), ["k"], "ts", "id", timedelta(0))


def test_debounce_starts_new_burst_when_gap_exceeds_wait(table):
    df = table(make_rows_at_minutes(0, 10, 20, 31, None, None), SCHEMA)
    bursts = debounce(df, ["k"], "ts", "id", WAIT).select("id", "last_ts", "n_rows")
    end_times = [START + timedelta(minutes=minute) for minute in (20, 31)]
    assert_same_rows(
        bursts, [(0, end_times[0], 3), (3, end_times[1], 1), (4, None, 1), (5, None, 1)]
    )


@pytest.mark.usefixtures("split_keys")
def test_debounce_merges_burst_across_hot_key_slices(table):
    bursts = debounce(
        table(make_rows_at_minutes(*range(500)), SCHEMA), ["k"], "ts", "id", WAIT
    )
    assert_same_rows(bursts, [(0, "a", START, START + timedelta(minutes=499), 500)])
