"""A store backed by Parquet tables in a single folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.frames import empty_frame
from shelfwatch.schemas import ITEM_KEY, column_names
from shelfwatch.sources.files import glob, make_folder, work_folder
from shelfwatch.sources.sinks import BatchLog
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.base import STORE_SCHEMAS, HighWater, Store

PARTITIONS = {"status": ["run_id"]}
# Sorted files compress better, and their statistics let selective key lookups skip most rows.
_SORT_COLUMNS = {
    "platforms": ["platform_id"],
    "items": ITEM_KEY,
    "specs": ["specs_id"],
    "status": ["run_id", "specs_id", "status_id"],
}


class FolderStore(Store):
    """Stores each table under `folder`, with the history partitioned by run.

    With `copy_of`, the store starts as a shallow copy of existing tables: they are read in
    place and never modified, and only new rows are written to the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, copy_of: StoreTables | None = None
    ):
        self.spark = spark
        self._copy_of = copy_of
        self._copy_marker = f"{folder}/_extends_other_tables"
        if copy_of is None and glob(spark, self._copy_marker):
            raise ValueError(
                f"{folder} extends other tables and cannot be opened without them"
            )
        self._logs = {
            name: BatchLog(spark, f"{folder}/{name}", schema, PARTITIONS.get(name, ()))
            for name, schema in STORE_SCHEMAS.items()
        }

    def create(self) -> None:
        if self._copy_of is None:
            for name, log in self._logs.items():
                log.append(empty_frame(self.spark, STORE_SCHEMAS[name]), batch=0)

    def read(self, table: str) -> DataFrame:
        df = self._logs[table].read()
        return (
            df
            if self._copy_of is None
            else df.unionByName(getattr(self._copy_of, table))
        )

    def append(self, table: str, df: DataFrame, finish: bool = True) -> None:
        """Append rows. `finish=False` leaves the files uncommitted, e.g. to test recovery."""
        if self._copy_of is not None:
            make_folder(self.spark, self._copy_marker)
        df = df.select(*column_names(STORE_SCHEMAS[table]))
        self._logs[table].append(
            df.sortWithinPartitions(*_SORT_COLUMNS[table]), finish=finish
        )

    def high_water(self) -> HighWater:
        """Return the latest non-empty batch's high-water mark, as ids and runs only increase."""
        status_log = self._logs["status"]
        for batch in reversed(status_log.batches()):
            high_water_mark = _get_high_water_mark(status_log.read([batch]))
            if high_water_mark.run_id is not None:
                return high_water_mark
        return (
            HighWater(None, None)
            if self._copy_of is None
            else _get_high_water_mark(self._copy_of.status)
        )


def create_working_copy(tables: StoreTables) -> FolderStore:
    """Create a writable shallow copy of `tables` in a new folder under the shared work folder."""
    spark = tables.status.sparkSession
    return FolderStore(spark, work_folder(spark, "store"), copy_of=tables)


def _get_high_water_mark(status: DataFrame) -> HighWater:
    return HighWater(*status.agg(F.max("run_id"), F.max("status_id")).first())
