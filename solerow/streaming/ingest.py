"""Ingest JSON-lines files from a landing folder, processing each file once."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from solerow.functions.columns import cols
from solerow.sources.folders import Folder, Location
from solerow.sources.json_lines import (
    BLANK,
    LineSchema,
    parse_and_validate_lines,
    list_hidden_paths,
    stream_lines,
)
from solerow.sources.literals import create_local_df
from solerow.sources.series import FolderSeries
from solerow.streaming.job import MicroBatchJob
from solerow.tables.appending import LogTable
from solerow.validation import require_comparable

_QUARANTINE_COLUMNS = ["file_name", "raw_line", "problem"]
HIDDEN_FILE_REASON = "not read: its name starts with _ or ."

logger = logging.getLogger(__name__)


class JsonLinesIngestJob(MicroBatchJob):
    """Keep the latest valid record per key in ``table`` and the invalid lines in ``quarantine``.

    The checkpoint tracks processed files, so a rerun reads only new ones. Ties in ``order_by`` are
    broken by the raw line text, which makes the table independent of how lines are distributed
    across files and runs. Blank lines are skipped.

    Spark cannot read files or folders whose names start with ``_`` or ``.``. They are logged at
    each start and listed in the quarantine until they are renamed. For multi-file uploads,
    ``upload_name`` maps a file's path within ``landing_path`` to the name to report.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: Location,
        folder: Location,
        schema: LineSchema,
        keys: Sequence[str],
        order_by: Sequence[str],
        upload_name: Callable[[Column], Column] | None = None,
    ):
        lines_df = stream_lines(spark, landing_path)
        self.landing = Folder(spark, landing_path)
        if upload_name:
            lines_df = lines_df.withColumn("file_name", upload_name(col("file_name")))
        super().__init__(parse_and_validate_lines(lines_df, schema), folder)
        require_comparable(self.stream, keys=keys, order_by=order_by)
        table_schema = self.stream.select(*cols(schema.members), "raw_line").schema
        self.table = LogTable(
            spark, self.folder / "table", table_schema, keys, [*order_by, "raw_line"]
        )
        self.rejected = FolderSeries(spark, self.folder / "quarantine")

    def writer(self) -> DataStreamWriter:
        for name in list_hidden_paths(self.landing):
            logger.warning("%s/%s is %s", self.landing, name, HIDDEN_FILE_REASON)
        return super().writer()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        problem = col("problem")
        batch_df.persist()
        try:
            invalid_df = batch_df.filter(problem != BLANK).select(*_QUARANTINE_COLUMNS)
            self.rejected.write_once(batch_id, invalid_df.hint("rebalance"))
            valid_df = batch_df.filter(problem.isNull()).select(
                *cols(self.table.schema.names)
            )
            self.table.append(batch_id, self.table.merge(valid_df))
        finally:
            batch_df.unpersist()
        self.table.compact_if_due()

    def result(self) -> DataFrame:
        """Return one row per key, with a column for each JSON field in the schema."""
        return self.table.current().drop("raw_line")

    def quarantine(self) -> DataFrame:
        """Return each invalid ``raw_line`` and skipped file, with ``file_name`` and ``problem``."""
        schema = self.stream.select(*_QUARANTINE_COLUMNS).schema.toNullable()
        hidden_files = [
            (name, None, HIDDEN_FILE_REASON) for name in list_hidden_paths(self.landing)
        ]
        return self.rejected.read_all(schema).union(
            create_local_df(self.spark, hidden_files, schema.toDDL())
        )
