"""Tests that deterministic jobs match their reference SQL on sample, edge-case and empty tables."""

import inspect

import pytest

from solerow.plans import reports
from solerow.plans.registry import get_jobs, get_reference_sql
from tests.comparison import assert_matches_sql, assert_same_rows

JOBS = get_jobs()
REFERENCE_SQL = get_reference_sql()

parametrize_jobs = pytest.mark.parametrize("name", REFERENCE_SQL)


@parametrize_jobs
def test_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), REFERENCE_SQL[name], sample_dir)


@parametrize_jobs
@pytest.mark.usefixtures("split_keys")
def test_edge_case_tables_with_hot_key_splitting(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_with_string_folder_path(spark, empty_dir, tmp_path, name):
    accepts_folder = "folder" in inspect.signature(JOBS[name]).parameters
    result_df = JOBS[name](spark, empty_dir, *[f"{tmp_path}/job"] * accepts_folder)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], empty_dir)
    else:
        assert result_df.count() <= 1


def test_latest_event_summary_on_smallest_sample(spark, data_root):
    assert_same_rows(
        reports.latest_event_summary(spark, str(data_root / "sf0.001")),
        [
            ("click", 15, 67387),
            ("error", 15, 43564),
            ("purchase", 15, 76367),
            ("signup", 15, 62012),
            ("view", 15, 78062),
        ],
    )
