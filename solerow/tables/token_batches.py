"""Load insert batches exactly once by retry token, even when they span multiple loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from solerow.functions.columns import col, cols, pack, exclude_names
from solerow.functions.hashing import combine_digests
from solerow.operators.batches import (
    BatchHeaderLayout,
    compute_batch_digests,
    classify_attempts,
    join_rows_to_batches,
)
from solerow.operators.survivors import keep_first, keep_latest
from solerow.sources.folders import Folder, Location, read_folders, write_parquet
from solerow.sources.series import FolderSeries
from solerow.sources.workspace import materialize, releasing_intermediates
from solerow.tables.keyed import KeyedState
from solerow.validation import require_same_schema

MIN_INDEX_LOADS = 8
PENDING_VERDICTS = ("orphan", "incomplete")

# ``pieces`` holds a digest of the batch's rows from each load, and ``held_in`` lists the loads
# that quarantined any of them.
_BATCH_STATE_SCHEMA = """
    has_header BOOLEAN, n_rows BIGINT, n_loaded BIGINT, verdict STRING, load_no BIGINT,
    pieces ARRAY<STRUCT<n_rows: BIGINT, sum_0: DECIMAL(38,0), sum_1: DECIMAL(38,0)>>,
    held_in ARRAY<BIGINT>
"""


class TokenBatchTable:
    """A table that deduplicates insert batches by the producer's retry token (idempotency key).

    A batch's header and rows may arrive in any order across any number of loads. Its rows are
    quarantined until it is complete. The ``loaded`` and ``retry`` verdicts are final: late-arriving
    rows inherit their batch's verdict. With ``allow_surplus``, exceeding the declared row count
    does not make a batch incomplete.

    Each load commits its rows, quarantined rows and ledger entries together. The ledger is indexed
    by batch and by token, so a load reads only the entries for its own batches and tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        header_schema: StructType,
        layout: BatchHeaderLayout,
        allow_surplus: bool = False,
    ):
        root = Folder(spark, path)
        self.schema = schema
        self.layout = layout
        self.allow_surplus = allow_surplus
        self.loads = FolderSeries(spark, root, "load")
        retry_of = StructField("retry_of", header_schema[layout.batch_id].dataType)
        header_fields = [header_schema[name] for name in layout.columns]
        self._entry = StructType(
            [*header_fields, retry_of, *StructType.fromDDL(_BATCH_STATE_SCHEMA)]
        )
        self._by_batch = KeyedState(
            root / "by_batch", self._entry, [layout.batch_id], ["load_no"]
        )
        self._by_token = KeyedState(
            root / "by_token", self._entry, layout.claim, ["load_no"]
        )

    def read(self) -> DataFrame:
        """Return the rows of all loaded batches."""
        return self.loads.read_all(self.schema, "rows")

    def quarantine(self) -> DataFrame:
        """Return the rows of batches that are still orphaned or incomplete, with the ``verdict``."""
        batch_col = self.layout.batch_id
        pending = self.ledger().filter(col("verdict").isin(*PENDING_VERDICTS))
        quarantined = self.loads.read_all(self.schema, "quarantine")
        return join_rows_to_batches(
            quarantined, pending.select(col(batch_col), "verdict"), batch_col
        )

    def ledger(self) -> DataFrame:
        """Return each batch's header, ``n_rows``, ``verdict``, ``retry_of`` and ``n_loaded``."""
        entries = self.loads.read_all(self._entry, "ledger").drop("pieces", "held_in")
        return keep_latest(entries, [self.layout.batch_id], ["load_no"])

    @releasing_intermediates()
    def load(
        self, headers: DataFrame, rows: DataFrame, load_no: int | None = None
    ) -> None:
        """Ingest headers and rows, and load any batches they complete.

        With ``load_no``, all rows are treated as new, and the load is skipped if that number was
        already used. Without it, a batch's rows are skipped if they duplicate either its rows from
        one earlier load or all its rows received so far.
        """
        require_same_schema(self.schema, rows.schema)
        batch_col = self.layout.batch_id
        current_load_no = self.loads.next_number() if load_no is None else load_no
        if current_load_no in self.loads:
            return
        self._update_indexes()
        entries = materialize(
            self._judged(self._changed(headers, rows, load_no is None), current_load_no)
        )
        with_new_rows = entries.filter("brings_rows")
        is_loaded = col("verdict") == "loaded"
        classified = join_rows_to_batches(
            rows, with_new_rows.select(col(batch_col), "verdict"), batch_col
        )
        released = self._held_rows(entries.filter(is_loaded & ~col("was_final")))
        loaded = classified.filter(is_loaded).drop("verdict").unionByName(released)
        pending = classified.filter(col("verdict").isin(*PENDING_VERDICTS))
        with self.loads.stage(current_load_no) as staging:
            write_parquet(entries.select(*cols(self._entry.names)), staging / "ledger")
            write_parquet(loaded, staging / "rows")
            write_parquet(pending.drop("verdict"), staging / "quarantine")

    def _update_indexes(self) -> None:
        next_load_no = self._by_batch.next_load()
        for load_no in self.loads.numbers():
            if load_no >= next_load_no:
                entries = (self.loads[load_no] / "ledger").read(self._entry)
                owns_token = (col("verdict") == "loaded") & col(
                    self.layout.token
                ).isNotNull()
                self._by_token.append(load_no, entries.filter(owns_token))
                self._by_batch.append(load_no, entries)
        self._by_token.compact_if_due(MIN_INDEX_LOADS)
        self._by_batch.compact_if_due(MIN_INDEX_LOADS)

    def _changed(
        self, headers: DataFrame, rows: DataFrame, skip_replays: bool
    ) -> DataFrame:
        """Return the batches with a new header or new rows, merged with their stored state."""
        layout = self.layout
        batch_col = self.layout.batch_id
        incoming = materialize(
            keep_first(layout.select(headers), [batch_col], layout.columns)
            .withColumn("has_header", lit(True))
            .join(compute_batch_digests(rows, batch_col), batch_col, "full")
        )
        existing = self._by_batch.merge(self._by_batch.rows_of(incoming))
        existing = existing.select(
            col(batch_col), pack(existing.columns).alias("known")
        )
        state, digest = F.col("known"), F.col("digest")
        digests = coalesce(state.pieces, array())
        had_header = state.has_header.eqNullSafe(True)
        is_replay = array_contains(digests, digest) | combine_digests(
            digests
        ).eqNullSafe(digest)
        has_new_rows = digest.isNotNull() & ~(is_replay & lit(skip_replays))
        new_digest = when(has_new_rows, digest)
        has_header = had_header | F.col("has_header").isNotNull()
        return (
            incoming.join(existing, batch_col, "left")
            .filter(has_new_rows | (has_header & ~had_header))
            .select(
                col(batch_col),
                *[
                    when(had_header, state[name]).otherwise(col(name)).alias(name)
                    for name in exclude_names(layout.columns, [batch_col])
                ],
                has_header.alias("has_header"),
                has_new_rows.alias("brings_rows"),
                array_compact(array_append(digests, new_digest)).alias("pieces"),
                coalesce(state.held_in, array()).alias("held_in"),
                coalesce(~state.verdict.isin(*PENDING_VERDICTS), lit(False)).alias(
                    "was_final"
                ),
                state.verdict.alias("verdict"),
                state.retry_of.alias("retry_of"),
            )
            .withColumn("n_rows", combine_digests(F.col("pieces"))["n_rows"])
        )

    def _judged(self, changed: DataFrame, current_load_no: int) -> DataFrame:
        changed = materialize(changed)
        attempts = changed.filter("NOT was_final")
        token_owners = self._by_token.rows_of(attempts)
        classified = classify_attempts(
            attempts, self.layout, token_owners, self.allow_surplus
        )
        load_no = lit(current_load_no).cast("long")
        is_quarantined = F.col("brings_rows") & col("verdict").isin(*PENDING_VERDICTS)
        return classified.unionByName(changed.filter("was_final")).withColumns(
            {
                "load_no": load_no,
                "n_loaded": when(col("verdict") == "loaded", F.col("n_rows")).otherwise(
                    0
                ),
                "held_in": array_compact(
                    array_append("held_in", when(is_quarantined, load_no))
                ),
            }
        )

    def _held_rows(self, entries: DataFrame) -> DataFrame:
        """Return the given batches' quarantined rows, reading only the loads that contain them."""
        load_nos = entries.select(explode("held_in")).distinct().collect()
        folders = [self.loads[load_no] / "quarantine" for (load_no,) in load_nos]
        rows = read_folders(entries.sparkSession, folders, self.schema)
        batch_col = self.layout.batch_id
        return (
            join_rows_to_batches(rows, entries.select(col(batch_col)), batch_col)
            if folders
            else rows
        )
