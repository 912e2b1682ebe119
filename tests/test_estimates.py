"""Tests that estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from solerow.operators import screening, sketches
from solerow.plans import estimates, streams
from solerow.sources.catalog import read_table
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


def approx_within(expected: int, rel_tolerance: float):
    return pytest.approx(expected, abs=max(2, rel_tolerance * expected))


def test_duplicate_profile(spark, data_dir, exact):
    [(expected_rows, expected_keys)] = exact(
        "SELECT count(*), count(DISTINCT (tenant_id, event_uid)) FROM deliveries"
    )
    [(n_rows, n_keys, n_duplicates)] = estimates.duplicate_profile_approx(
        spark, data_dir
    ).collect()
    assert (n_rows, n_keys) == (expected_rows, approx_within(expected_keys, 0.08))
    assert 0 <= n_duplicates == n_rows - n_keys


def test_weekly_users_from_daily_sketches(spark, data_dir, exact):
    weekly_counts = exact("""SELECT tenant_id, date_trunc('week', received_ts)::DATE,
            count(DISTINCT received_ts::DATE), count(DISTINCT [user_id])
        FROM deliveries GROUP BY ALL""")
    actual = estimates.distinct_users_from_summaries(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (tenant, week): (n_days, approx_within(n_users, 0.08))
        for tenant, week, n_days, n_users in weekly_counts
    }


def test_streaming_daily_users(spark, data_dir, exact):
    daily_counts = exact("""SELECT received_ts::DATE,
            count(*), count(DISTINCT [user_id]), count(DISTINCT [event_uid])
        FROM deliveries GROUP BY ALL""")
    actual = streams.stream_distinct_users_approx(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == {
        day: (n_rows, approx_within(n_users, 0.08), approx_within(n_events, 0.08))
        for day, n_rows, n_users, n_events in daily_counts
    }


def test_overlap(spark, data_dir, exact):
    stored_keys = set(exact("SELECT event_uid FROM stored_events"))
    feed_keys = set(exact("SELECT event_uid FROM deliveries"))
    [actual] = estimates.extract_overlap_approx(spark, data_dir).collect()
    assert (actual.n_stored, actual.n_feed) == (
        approx_within(len(stored_keys), 0.03),
        approx_within(len(feed_keys), 0.03),
    )
    assert abs(actual.n_shared - len(stored_keys & feed_keys)) <= max(
        2, 0.02 * len(stored_keys | feed_keys)
    )
    assert actual.n_new == actual.n_feed - actual.n_shared


def test_bloom_filter_has_no_false_negatives(spark, data_dir, exact):
    stored_keys = {key for (key,) in exact("SELECT event_uid FROM stored_events")}
    counts = dict(exact("SELECT event_uid, count(*) FROM deliveries GROUP BY ALL"))
    actual = estimates.screen_new_keys_approx(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], counts.items())
    flagged_keys = {row.event_uid for row in actual if row.maybe_stored}
    assert stored_keys & counts.keys() <= flagged_keys
    assert (
        len(flagged_keys - stored_keys) <= 0.02 * len(counts.keys() - stored_keys) + 3
    )


def test_lag_quantiles(spark, data_dir, exact):
    lags_by_tenant = dict(
        exact("""SELECT tenant, list(lag_us // 1000 ORDER BY lag_us) FROM (
                SELECT first_value(tenant_id) OVER arrival AS tenant,
                    epoch_us(received_ts) - epoch_us(first_value(received_ts) OVER arrival)
                        AS lag_us
                FROM deliveries
                WINDOW arrival AS (PARTITION BY event_uid ORDER BY received_ts, delivery_id)
                QUALIFY row_number() OVER arrival > 1
            ) GROUP BY tenant""")
    )
    actual = estimates.redelivery_lag_quantiles(spark, data_dir).collect()
    assert_same_rows([row.tenant_id for row in actual], lags_by_tenant)
    for row in actual:
        lags = lags_by_tenant[row.tenant_id]
        assert (row.n_repeats, row.max_ms) == (len(lags), lags[-1])
        for name, quantile in estimates.LAG_QUANTILES.items():
            min_rank = bisect_left(lags, row[name]) + 1
            max_rank = bisect_right(lags, row[name])
            tolerance = 0.005 * len(lags) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def test_sample_includes_all_rows_of_sampled_keys(spark, data_dir):
    deliveries = read_table(spark, data_dir, "deliveries").collect()
    sample = estimates.sample_whole_keys(spark, data_dir).collect()
    sampled_keys = {row.event_uid for row in sample}
    n_keys = len({row.event_uid for row in deliveries})
    assert_same_rows(
        sample, [row for row in deliveries if row.event_uid in sampled_keys]
    )
    assert abs(len(sampled_keys) - n_keys / 10) <= 1.5 * math.sqrt(n_keys) + 1


def test_key_sampling_is_stable_when_rows_are_added(spark):
    small_sample_df, large_sample_df = (
        sketches.sample_whole_keys(spark.range(n), ["id"], 0.1) for n in (500, 5000)
    )
    assert_same_rows(large_sample_df.filter("id < 500"), small_sample_df)


def test_merging_duplicate_sketches_does_not_double_count(spark):
    df = spark.range(100_000).selectExpr(
        "id % 60000 AS user", "id % 7 AS day", "1 AS week"
    )
    daily_sketches_df = sketches.build_key_sketches(df, ["user"], ["week", "day"])
    [(_, n_keys)] = sketches.merge_key_sketches(
        daily_sketches_df.union(daily_sketches_df), ["week"]
    ).collect()
    assert n_keys == approx_within(60_000, 0.04)


def test_overlap_of_sets_exceeding_sketch_capacity(spark):
    stored_df = spark.range(1_000_000)
    feed_df = spark.range(700_000, 2_000_000)
    [actual] = sketches.estimate_overlap(stored_df, feed_df, ["id"]).collect()
    assert actual[:3] == (
        approx_within(1_000_000, 0.01),
        approx_within(1_300_000, 0.01),
        approx_within(300_000, 0.03),
    )


def test_bloom_filter_at_capacity_has_low_false_positive_rate(spark):
    bloom_filter = screening.build_bloom_filter(spark.range(100_000), ["id"])
    flagged_df = screening.probe_bloom_filter(
        spark.range(200_000), ["id"], bloom_filter
    ).filter("maybe_stored")
    assert flagged_df.filter("id < 100000").count() == 100_000
    assert flagged_df.filter("id >= 100000").count() < 1_000


def test_finds_heavy_hitter_just_above_threshold_among_rare_keys(spark):
    df = spark.range(200_000).selectExpr("if(id % 990 = 0, null, id) AS k")
    assert_same_rows(
        sketches.find_heavy_hitters(df, ["k"], one_in=1000), [(None, 203, 200_000)]
    )
