"""An event table with an audit ledger that records the outcome of every delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from solerow.errors import VerificationError
from solerow.functions.columns import col, cols, pack
from solerow.layouts import Feed
from solerow.operators.fates import CleaningRules, classify_deliveries
from solerow.sources.folders import Location, write_parquet
from solerow.sources.series import FolderSeries
from solerow.sources.workspace import releasing_intermediates
from solerow.tables.verification import require_same_rows
from solerow.validation import require_same_schema


class CleanEventTable:
    """A table where each load commits its ``events``, ``ledger`` and ``quarantine`` atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        rules: CleaningRules,
    ):
        self.schema, self.rules = schema, rules
        self.loads = FolderSeries(spark, path, "load")

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as is, unless it already exists."""
        require_same_schema(self.schema, df.schema)
        if 0 not in self.loads:
            with self.loads.stage(0) as staging_dir:
                write_parquet(df, staging_dir / "events")

    def read(self) -> DataFrame:
        """Read all stored events."""
        return self.loads.read_all(self.schema, "events")

    @releasing_intermediates()
    def load(self, deliveries_df: DataFrame) -> DataFrame:
        """Append the events accepted by ``classify_deliveries`` and return the load's ledger.

        Nothing is committed unless each delivery has exactly one outcome and each added key one row.
        """
        rules = self.rules
        delivery_id = self.rules.feed.delivery_id
        require_same_schema(
            self.schema, deliveries_df.select(*cols(self.schema.names)).schema
        )
        outcomes_df = classify_deliveries(deliveries_df, self.read(), rules)
        load_id = self.loads.next_number()
        invalid_df = deliveries_df.withColumn("reason", rules.defect).filter(
            "reason IS NOT NULL"
        )
        with self.loads.stage(load_id) as staging_dir:
            write_parquet(outcomes_df, staging_dir / "ledger")
            write_parquet(invalid_df, staging_dir / "quarantine")
            ledger_df = (staging_dir / "ledger").read(outcomes_df.schema)
            added_df = deliveries_df.join(
                ledger_df.filter("fate = 'added'"), delivery_id, "left_semi"
            )
            write_parquet(
                added_df.select(*cols(self.schema.names)), staging_dir / "events"
            )
            verify_load(
                deliveries_df,
                ledger_df,
                (staging_dir / "events").read(self.schema),
                rules.feed,
            )
        return (self.loads[load_id] / "ledger").read(outcomes_df.schema)


def verify_load(
    deliveries_df: DataFrame, ledger_df: DataFrame, events_df: DataFrame, feed: Feed
) -> None:
    """Raise ``VerificationError`` unless the ledger reconciles with the deliveries and events."""
    id_col = col(feed.delivery_id)
    require_same_rows(
        deliveries_df.select(id_col),
        ledger_df.select(id_col),
        "the fates do not cover the feed",
    )
    n_events, n_keys = events_df.agg(
        count("*"), count_distinct(pack(feed.keys))
    ).first()
    n_added = ledger_df.filter("fate = 'added'").count()
    if not n_added == n_events == n_keys:
        raise VerificationError(
            f"{n_added} added deliveries gave {n_events} rows of {n_keys} keys"
        )
