"""Intermediate storage under ``spark.checkpoint.dir`` that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from solerow.sources.folders import Folder, ScratchFolder, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[ScratchFolder]] = ContextVar("tables to release")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="solerow-"))
    return Folder(spark, sc.getCheckpointDir())


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Publish results before leaving the block; DataFrames built inside it cannot be read afterward.
    """
    scratch_dirs = []
    token = _pending_cleanup.set(scratch_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for scratch in scratch_dirs:
            scratch.remove()


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._newest: ScratchFolder | None = None

    def store(self, df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Materialize ``df`` and collect its metrics, then delete the previous checkpoint."""
        scratch = ScratchFolder(get_shared_folder(df.sparkSession))
        observation = Observation()
        _pending_cleanup.get([]).append(scratch)
        metrics = [expr.alias(name) for name, expr in measures.items()]
        write_parquet(
            df.observe(observation, *metrics) if metrics else df, scratch / "table"
        )
        if self._newest:
            self._newest.remove()
        self._newest = scratch
        return (scratch / "table").read(df.schema), observation.get if metrics else {}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the shared folder.

    Unlike ``DataFrame.checkpoint``, a Parquet table supports column pruning and has a known size.
    The size estimate of a checkpointed join grows with every iteration of a loop.
    """
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with aggregate metrics computed in the same pass."""
    return IterationCheckpointer().store(df, **measures)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]
