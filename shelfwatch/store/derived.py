"""Derived tables that are seeded from the store and updated incrementally with each run."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import Materializer, scratch
from shelfwatch.sources.sinks import KeyedTable, distinct_runs
from shelfwatch.sources.tables import StoreTables


class DerivedTable(ABC):
    """A keyed table whose version is the ID of the last run merged into it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._table = KeyedTable(spark, path, schema, key)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()

    def update(self, store: StoreTables, observations: DataFrame) -> None:
        """Seed the table from `store` if it is new, then merge each run newer than its version."""
        run_ids = distinct_runs(observations)
        if self._table.version() is None:
            self._table.upsert(self._seed_rows(store), min([0, *run_ids]) - 1)
        last_merged_run = self._table.version()
        for run_id in (run_id for run_id in run_ids if run_id > last_merged_run):
            with scratch(observations.sparkSession) as materialize:
                run_observations = observations.filter(f"run_id = {run_id}")
                self._table.upsert(
                    self._changed_rows(run_observations, materialize), run_id
                )

    @abstractmethod
    def _seed_rows(self, store: StoreTables) -> DataFrame:
        """Return the table's initial rows, before any run is merged."""

    @abstractmethod
    def _changed_rows(
        self, observations: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the rows to upsert for one run. `observations` may contain duplicates."""
