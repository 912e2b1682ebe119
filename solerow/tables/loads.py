"""Tables with idempotent loads: a rerun, even after an interruption, adds no duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructField, StructType

from solerow.functions.columns import col, cols
from solerow.functions.hashing import key_hash
from solerow.operators.batches import (
    compute_batch_digests,
    mark_replays,
    join_rows_to_batches,
)
from solerow.operators.survivors import new_rows
from solerow.sources.folders import Location, write_parquet
from solerow.sources.series import FolderSeries
from solerow.sources.workspace import releasing_intermediates
from solerow.tables.appending import AppendTable
from solerow.tables.keyed import MAX_BROADCAST_ROWS
from solerow.validation import require_columns, require_same_schema

MIN_FILTERED_BYTES = 256 << 20


class InsertOnlyTable:
    """A table that inserts each key once and never updates it."""

    def __init__(self, spark: SparkSession, path: Location, schema: StructType):
        self.schema = schema
        self.loads = FolderSeries(spark, path, "load")

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` without deduplicating. No-op if the table exists."""
        require_same_schema(self.schema, rows.schema)
        self.loads.write_once(0, rows)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.loads.read_all(self.schema)

    def load(
        self, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Insert the latest row for each new key and return those rows, read back from storage.

        ``incoming`` may have extra columns, such as ordering columns; they are not stored.
        """
        require_columns(incoming, stored_columns=self.schema.names)
        existing = self._possible_matches(incoming, keys)
        inserts = new_rows(incoming, existing, keys, order_by).select(
            *cols(self.schema.names)
        )
        require_same_schema(self.schema, inserts.schema)
        load_no = self.loads.next_number()
        self.loads.write_once(load_no, inserts)
        return self.loads[load_no].read(self.schema)

    def feed(
        self, rollup: AppendTable, summarize: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append a summary of each unprocessed load to ``rollup``.

        Only inserted rows are summarized, and each summary is appended under its load number, so
        neither a redelivery nor an interruption between ``load`` and ``feed`` double-counts a row.
        """
        next_load_no = rollup.next_load()
        for load_no in self.loads.numbers():
            if load_no >= next_load_no:
                rollup.append(load_no, summarize(self.loads[load_no].read(self.schema)))

    def _possible_matches(self, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter a large table by a small load's key hashes to avoid shuffling all its keys."""
        existing = self.read()
        is_large = self.loads.size(self.loads.numbers()) >= MIN_FILTERED_BYTES
        if not is_large or incoming.count() > MAX_BROADCAST_ROWS:
            return existing
        key_hashes = broadcast(
            incoming.select(key_hash(keys).alias("__offered")).distinct()
        )
        return existing.join(
            key_hashes, key_hash(keys) == F.col("__offered"), "left_semi"
        )


class BatchTable:
    """A table that deduplicates insert batches by content.

    Each load commits its rows together with its ledger entries, which record every batch's digest.
    Later loads are checked against the ledger, so stored rows are never rescanned.
    """

    def __init__(
        self, spark: SparkSession, path: Location, schema: StructType, batch_col: str
    ):
        self.schema, self.batch_col = schema, batch_col
        self.loads = FolderSeries(spark, path, "load")

    def read(self) -> DataFrame:
        """Return the rows of all loaded batches."""
        return self.loads.read_all(self.schema, "rows")

    def ledger(self) -> DataFrame:
        """Return every received batch with its ``digest`` and, if it was skipped, ``replay_of``."""
        digest_schema = compute_batch_digests(self.read(), self.batch_col).schema
        replay_of = StructField("replay_of", self.schema[self.batch_col].dataType)
        return self.loads.read_all(StructType([*digest_schema, replay_of]), "ledger")

    @releasing_intermediates()
    def load(self, rows: DataFrame) -> None:
        """Load batches, skipping duplicates of a stored batch or an incoming one with a lower id.

        Each batch must arrive complete: ids already in the ledger are ignored.
        """
        require_same_schema(self.schema, rows.schema)
        batch_col, ledger = self.batch_col, self.ledger()
        is_original = F.col("replay_of").isNull()
        existing = (
            ledger.filter(is_original)
            .drop("replay_of")
            .withColumn("is_new", lit(False))
        )
        incoming = compute_batch_digests(rows, batch_col).join(
            ledger, batch_col, "left_anti"
        )
        candidates = existing.unionByName(incoming.withColumn("is_new", lit(True)))
        entries = (
            mark_replays(candidates, batch_col, ["is_new", batch_col])
            .filter("is_new")
            .drop("is_new")
        )
        with self.loads.stage(self.loads.next_number()) as staging:
            write_parquet(entries, staging / "ledger")
            originals = (
                (staging / "ledger")
                .read(ledger.schema)
                .filter(is_original)
                .select(col(batch_col))
            )
            write_parquet(
                join_rows_to_batches(rows, originals, batch_col), staging / "rows"
            )
