"""Tests for the command-line interface."""

import pytest

from solerow.cli import main
from solerow.plans.registry import get_jobs
from tests.comparison import assert_same_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_to_parquet(spark, sample_dir, tmp_path):
    main(
        ["run", "duplicate_profile", sample_dir, "--output", str(tmp_path / "profile")]
    )
    output_df = spark.read.parquet(str(tmp_path / "profile"))
    assert_same_rows(output_df, get_jobs()["duplicate_profile"](spark, sample_dir))


def test_load_into_same_folder_is_idempotent(spark, sample_dir, tmp_path):
    load_args = [
        "run",
        "load_new_events",
        sample_dir,
        "--folder",
        str(tmp_path / "events"),
    ]
    for output, adds_rows in (("first", True), ("second", False)):
        main([*load_args, "--output", str(tmp_path / output)])
        assert spark.read.parquet(str(tmp_path / output)).isEmpty() != adds_rows


def test_rejects_folder_option_for_stateless_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "duplicate_profile", "data", "--folder", "somewhere"])
    assert "keeps no tables" in capsys.readouterr().err
