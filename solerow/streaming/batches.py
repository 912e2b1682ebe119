"""Load insert batches whose headers and rows arrive on separate streams."""

from pyspark.sql import DataFrame

from solerow.functions.columns import pack
from solerow.operators.batches import BatchHeaderLayout
from solerow.sources.folders import Location
from solerow.sources.workspace import materialize
from solerow.streaming.job import MicroBatchJob
from solerow.tables.token_batches import TokenBatchTable


class BatchLoadJob(MicroBatchJob):
    """Append each batch to ``table`` once it has its header and at least its declared row count.

    Either stream may lag indefinitely, and no late data is dropped. As long as each stream delivers
    a producer's batches in order, the result does not depend on how the streams interleave.
    """

    def __init__(
        self,
        headers: DataFrame,
        rows: DataFrame,
        folder: Location,
        layout: BatchHeaderLayout,
    ):
        combined_df = (
            layout.select(headers)
            .select(pack(layout.columns).alias("header"))
            .unionByName(
                rows.select(pack(rows.columns).alias("row")), allowMissingColumns=True
            )
        )
        super().__init__(combined_df, folder)
        schemas = rows.schema, headers.schema
        self.table = TokenBatchTable(
            self.spark, self.folder / "table", *schemas, layout, allow_surplus=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        input_df = materialize(batch_df)
        headers, rows = (
            input_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ("header", "row")
        )
        self.table.load(headers, rows, load_no=batch_id)

    def result(self) -> DataFrame:
        """Return ``n_rows``, ``verdict``, ``retry_of`` and ``n_loaded`` for each batch."""
        batch_id_col = self.table.layout.batch_id
        return self.table.ledger().select(
            batch_id_col, "n_rows", "verdict", "retry_of", "n_loaded"
        )
