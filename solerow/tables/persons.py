"""Incremental identity resolution that assigns stable person ids to duplicate profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, posexplode, struct
from pyspark.sql.types import StructType

from solerow.errors import DestinationError
from solerow.functions.columns import col, cols, quote
from solerow.operators.clusters import MAX_PASSES, connect
from solerow.operators.skew import HotKeys
from solerow.sources.folders import Location, read_folders, write_parquet
from solerow.sources.series import FolderSeries
from solerow.sources.workspace import (
    materialize,
    materialize_and_count,
    releasing_intermediates,
)
from solerow.validation import require_comparable

_RETIRED_SCHEMA = "person_id BIGINT, successor_id BIGINT, load_no INT"


class PersonRegistry:
    """A registry of persons, each a connected component of profiles linked by equal match keys.

    A person takes the id of its oldest profile (earliest load, then lowest id), so a stored id
    changes only when two persons merge. Each load commits the full ``registry`` and the ids it
    ``retired``. Ids are integers, unique within a load. Match keys are strings; nulls never match.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        id_col: str,
        match_keys: Sequence[str],
    ):
        self.spark = spark
        self.id_col = id_col
        self.match_keys = match_keys
        self.loads = FolderSeries(spark, path, "load")
        keys_ddl = ", ".join(f"{quote(key)} STRING" for key in match_keys)
        self.schema = StructType.fromDDL(
            f"{quote(id_col)} BIGINT, {keys_ddl}, load_no INT, "
            "first_person_id BIGINT, person_id BIGINT, person_load_no INT"
        )

    def read(self) -> DataFrame:
        """Return each profile with its ``load_no``, initial person id and current ``person_id``."""
        latest = [
            self.loads[load_no] / "registry" for load_no in self.loads.numbers()[-1:]
        ]
        return read_folders(self.spark, latest, self.schema)

    def retired(self) -> DataFrame:
        """Return each retired ``person_id`` with its ``successor_id`` and ``load_no``."""
        return self.loads.read_all(StructType.fromDDL(_RETIRED_SCHEMA), "retired")

    @releasing_intermediates()
    def register(
        self, load_no: int, profiles: DataFrame, max_passes: int = MAX_PASSES
    ) -> None:
        """Register new profiles. No-op if the load is already registered.

        An existing person enters the graph as a single node, and only if it shares a match key with
        a new profile. Raises ``NotConvergedError`` rather than committing partially merged persons.
        """
        require_comparable(profiles, id_col=[self.id_col], match_keys=self.match_keys)
        if load_no in self.loads:
            return
        if load_no < self.loads.next_number():
            raise DestinationError(f"load {load_no} comes after a later one")
        existing = self.read()
        load_no_lit = lit(load_no)
        new_profiles = materialize(
            profiles.select(col(self.id_col).cast("long"), *cols(self.match_keys))
            .join(existing, self.id_col, "left_anti")
            .withColumns({"load_no": load_no_lit, "person_load_no": load_no_lit})
            .withColumn("person_id", col(self.id_col))
        )
        merges = connect(self._links(existing, new_profiles), max_passes)
        successors = merges.selectExpr("high.person_id", "low AS successor")
        all_profiles = existing.unionByName(new_profiles, allowMissingColumns=True)
        person_id = coalesce("successor.person_id", "person_id")
        registry = (
            HotKeys.find(all_profiles, ["person_id"])
            .lookup(all_profiles, successors, "left", spread_by=[self.id_col])
            .withColumns(
                {
                    "first_person_id": coalesce("first_person_id", person_id),
                    "person_id": person_id,
                    "person_load_no": coalesce(
                        "successor.person_load_no", "person_load_no"
                    ),
                }
            )
        )
        retired = merges.filter(F.col("high.person_load_no") < load_no).select(
            "high.person_id",
            F.col("low.person_id").alias("successor_id"),
            load_no_lit.alias("load_no"),
        )
        with self.loads.stage(load_no) as staging:
            write_parquet(
                registry.select(*cols(self.schema.names)), staging / "registry"
            )
            write_parquet(retired, staging / "retired")

    def _links(self, existing: DataFrame, new_profiles: DataFrame) -> DataFrame:
        """For each incoming match key, build edges from the persons sharing it to the oldest one."""
        new_contacts = self._contacts(new_profiles)
        join_keys = ["kind", "value"]
        existing_contacts = self._contacts(existing).distinct()
        matched = existing_contacts.join(
            new_contacts.select(join_keys).distinct(), join_keys, "semi"
        )
        contacts, n_contacts = materialize_and_count(new_contacts.unionByName(matched))
        return (
            HotKeys.find(contacts, join_keys, n_contacts)
            .attach(contacts, "low", F.min("person"), spread_by=["person"])
            .selectExpr("person AS high", "low")
        )

    def _contacts(self, profiles: DataFrame) -> DataFrame:
        values = posexplode(array(*cols(self.match_keys))).alias("kind", "value")
        return profiles.select(_person_sort_key().alias("person"), values).filter(
            "value IS NOT NULL"
        )


def _person_sort_key() -> Column:
    """Return a struct that identifies a person and sorts oldest first."""
    return struct("person_load_no", "person_id")
