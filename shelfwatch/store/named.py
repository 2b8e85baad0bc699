"""A folder store registered in the Spark catalog so that SQL can query its tables by name."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import column_names
from shelfwatch.sources.files import glob
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.base import STORE_SCHEMAS
from shelfwatch.store.folder import PARTITIONS, FolderStore


class CatalogStore(FolderStore):
    """Exposes its tables as the views `platforms`, `items`, `specs` and `status` in `namespace`.

    Each view reads a catalog table `NAME_files`, whose partitions point to committed batches.
    Partitions are registered as the last step of a write, so SQL never sees uncommitted data.
    The tables and views persist for the lifetime of the session's catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str):
        if not namespace.isidentifier():
            raise ValueError(f"not a plain namespace name: {namespace!r}")
        super().__init__(spark, folder)
        self._folder, self._namespace = folder, namespace

    def create(self) -> None:
        """Create the store and its catalog objects, and register any missing committed batches.

        Batches can be missing after an interruption or a write through a plain `FolderStore`.
        """
        super().create()
        database_location = _quote_sql_string(f"{self._folder}/namespace")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._namespace}` LOCATION {database_location}"
        )
        for table, schema in STORE_SCHEMAS.items():
            backing_table = self._name(f"{table}_files")
            location = f"{self._folder}/{table}"
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {backing_table} ({schema}, batch bigint) USING parquet
                    PARTITIONED BY ({", ".join(["batch", *PARTITIONS.get(table, ())])})
                    LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(location)}"""
            )
            if self.spark.catalog.getTable(backing_table).description != location:
                raise ValueError(f"{self._namespace} already names another store")
            self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {self._name(table)}
                    AS SELECT {", ".join(column_names(schema))} FROM {backing_table}""")
            self._show_finished_writes(table)

    def append(self, table: str, df: DataFrame, finish: bool = True) -> None:
        super().append(table, df, finish)
        self._show_finished_writes(table)

    def named_tables(self) -> StoreTables:
        """Read the four tables through their catalog views."""
        return StoreTables(
            *(self.spark.table(self._name(table)) for table in STORE_SCHEMAS)
        )

    def _name(self, table: str) -> str:
        return f"`{self._namespace}`.{table}"

    def _show_finished_writes(self, table: str) -> None:
        backing_table = self._name(f"{table}_files")
        partitions = self.spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
        registered = {spec.split("/")[0] for (spec,) in partitions}
        committed = {
            f"batch={batch}": path
            for batch, path in self._logs[table].folders().items()
        }
        new_partitions = {
            spec: path for spec, path in committed.items() if spec not in registered
        }
        for column in PARTITIONS.get(table, ()):
            new_partitions = {
                f"{spec}, {subfolder.rpartition('/')[2]}": subfolder
                for spec, path in new_partitions.items()
                for subfolder in glob(self.spark, f"{path}/{column}=*")
            }
        if new_partitions:
            clauses = (
                f"PARTITION ({spec}) LOCATION {_quote_sql_string(path)}"
                for spec, path in new_partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
