"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, when

from solerow.operators.skew import MIN_SLICE_ROWS_SETTING
from solerow.plans.registry import get_jobs
from solerow.sources.catalog import read_table, table_path

JOBS = get_jobs()

# Number of hash-partitioned shuffles per job when there are no hot keys.
EXPECTED_SHUFFLES = {
    "sample_whole_keys": 0,
    "duplicate_profile_approx": 0,
    "distinct_rows": 1,
    "union_distinct": 1,
    "keep_latest": 1,
    "keep_latest_live": 1,
    "drop_consecutive": 1,
    "throttle_repeats": 1,
    "mark_duplicates": 1,
    "merge_sparse_updates": 1,
    "join_fanout_audit": 1,
    "state_as_of": 1,
    "net_changes": 1,
    "debounce_repeats": 2,
    "reconcile_extracts": 2,
    "batch_overlap": 2,
    "events_with_record_state": 3,
}

# Maximum (shuffles, input scans) per job when a third of the rows share one key.
# The additional shuffles contain only hot-key rows or one aggregate per slice.
HOT_KEY_EXPECTATIONS = {
    "keep_latest": (1, 1),
    "mark_duplicates": (2, 2),
    "drop_consecutive": (3, 2),
    "dedup_json_payloads": (3, 2),
    "merge_sparse_updates": (4, 2),
    "events_with_record_state": (6, 4),
    "debounce_repeats": (7, 4),
    "version_history": (8, 4),
}


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    hot_values = {"tenant_id": 1, "user_id": 1, "record_key": "hot", "event_uid": "hot"}
    hot_values |= {"event_type": "view", "amount": None}
    for table_name, id_col in (
        ("deliveries", "delivery_id"),
        ("record_log", "change_id"),
    ):
        df = read_table(spark, sample_dir, table_name)
        is_hot = col(id_col) % 3 == 0
        for key in hot_values.keys() & df.columns:
            df = df.withColumn(key, when(is_hot, hot_values[key]).otherwise(df[key]))
        df.write.parquet(table_path(output_dir, table_name))
    return str(output_dir)


@pytest.fixture
def steps_of(capsys, configure):
    """Return a helper that lists plan node details by type. Reused exchanges are listed once."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def find_plan_nodes(df, node_type: str) -> list[str]:
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {node_type}.*?\n\n", capsys.readouterr().out, re.M | re.S
        )

    return find_plan_nodes


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_joins(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == EXPECTED_SHUFFLES[name]
    assert not re.search("Join|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize("name", ["keep_latest", "keep_first", "keep_n_per_key"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_key_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir, plan_of
):
    latest_df = JOBS["keep_latest"](spark, sample_dir)
    plan = plan_of(
        latest_df.filter("user_id = 7 AND tenant_id = 3").select("delivery_id")
    )
    [scan] = re.findall("FileScan.*", plan)
    assert "EqualTo(user_id,7)" in scan
    assert "EqualTo(tenant_id" not in scan and "props" not in scan


def test_content_deduplication_does_not_shuffle_text(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["dedup_by_content"](spark, sample_dir))
    assert "text#" not in plan[: plan.index("sha2(")]


@pytest.mark.parametrize("name", HOT_KEY_EXPECTATIONS)
def test_hot_key_shuffles_and_scans_are_bounded(
    spark, skewed_dir, steps_of, configure, monkeypatch, name
):
    configure(MIN_SLICE_ROWS_SETTING, 200)
    monkeypatch.setattr("solerow.plans.history.publish", lambda df, *_: df)
    result_df, (max_shuffles, max_scans) = (
        JOBS[name](spark, skewed_dir),
        HOT_KEY_EXPECTATIONS[name],
    )
    assert 0 < len(steps_of(result_df, "Exchange")) <= max_shuffles
    assert (
        0
        < sum("skewed" in scan for scan in steps_of(result_df, "Scan parquet"))
        <= max_scans
    )


def test_only_hot_payloads_are_shuffled_twice(spark, skewed_dir, plan_of, configure):
    configure(MIN_SLICE_ROWS_SETTING, 200)
    regular_branch, hot_branch, _ = plan_of(
        JOBS["dedup_json_payloads"](spark, skewed_dir)
    ).split("FileScan")
    assert (regular_branch.count("Exchange"), hot_branch.count("Exchange")) == (1, 2)


@pytest.mark.parametrize(
    ("name", "payload"),
    [("diverging_partitions", "props#"), ("store_content_once", "text#")],
)
def test_reports_do_not_shuffle_payload_columns(
    spark, sample_dir, steps_of, name, payload
):
    shuffles = steps_of(JOBS[name](spark, sample_dir), "Exchange")
    assert shuffles and not any(payload in shuffle for shuffle in shuffles)


def test_rollup_does_not_expand_rows(spark, sample_dir, plan_of):
    assert "Expand" not in plan_of(JOBS["distinct_users_rollup"](spark, sample_dir))
