"""Column mappings for the two table layouts shared across jobs: feeds and change logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from solerow.validation import require_comparable


@dataclass(frozen=True)
class Feed:
    """An at-least-once feed with one row per delivery.

    Attributes:
        keys: Columns that identify an event across all of its deliveries.
        received_at: Arrival time; a non-null ``TIMESTAMP_NTZ``.
        delivery_id: Unique row ID; breaks ties between equal arrival times.
    """

    keys: Sequence[str]
    received_at: str
    delivery_id: str

    @property
    def arrival(self) -> list[str]:
        """Columns that sort rows in arrival order."""
        return [self.received_at, self.delivery_id]

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` unless ``df`` has the configured columns."""
        require_comparable(df, keys=self.keys, arrival=self.arrival)


@dataclass(frozen=True)
class ChangeLog:
    """An append-only log with one row per version of a record.

    Attributes:
        keys: Columns that identify a record.
        version: Source version; higher is newer and null is oldest.
        change_id: Non-null tiebreaker for equal versions. Rows sharing it are duplicates of the
            same change.
        logged_at: Ingestion time; a non-null ``TIMESTAMP_NTZ``.
        deleted: True for a tombstone; false or null for a live version.
    """

    keys: Sequence[str]
    version: str
    change_id: str
    logged_at: str
    deleted: str

    @property
    def order_by(self) -> list[str]:
        """Columns that sort a record's versions, with the current state last."""
        return [self.version, self.change_id]

    @property
    def arrival(self) -> list[str]:
        """Columns that sort rows in arrival order."""
        return [self.logged_at, self.change_id]

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` unless ``df`` has the configured columns."""
        require_comparable(
            df,
            keys=self.keys,
            order_by=self.order_by,
            arrival=self.arrival,
            deleted=[self.deleted],
        )
