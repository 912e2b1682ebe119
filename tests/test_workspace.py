"""Tests that intermediate results are written to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from solerow.operators.clusters import connect
from solerow.sources.folders import Folder
from solerow.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    releasing_intermediates,
    get_shared_folder,
)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and no checkpoint directory."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_is_read_from_session_config():
    session = fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(session).path == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(fake_cluster_session({}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        get_shared_folder(spark).contains(Folder(spark, file)) for file in files
    )


def test_releases_only_intermediates_created_within_context(spark):
    outer_df = materialize(spark.range(10))
    names_before = get_shared_folder(spark).names()
    with releasing_intermediates():
        assert materialize(outer_df).count() == 10
    assert get_shared_folder(spark).names() == names_before and outer_df.count() == 10


def test_connect_retains_only_final_iteration_output(spark):
    names_before = get_shared_folder(spark).names()
    assert (
        connect(spark.range(40).selectExpr("id + 1 AS high", "id AS low")).count() == 40
    )
    assert len(get_shared_folder(spark).names()) == len(names_before) + 1
