"""Four idempotent sinks on plain Parquet, so a job interrupted at any point can be rerun.

Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.frames import empty_frame, union_all
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import to_single_partition
from shelfwatch.sources.files import glob


def distinct_runs(df: DataFrame) -> list[int]:
    """Collect the sorted distinct run IDs. Their count grows with time, not with data volume."""
    return sorted(
        row.run_id
        for row in to_single_partition(df).select("run_id").distinct().collect()
    )


def filter_new_rows(batch: DataFrame, existing: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of `batch` whose ID is not in `existing`.

    IDs increase in arrival order, so filtering on the batch's minimum ID lets Parquet statistics
    skip nearly all existing rows.
    """
    min_id = batch.agg(F.min(id_column)).scalar()
    return batch.join(existing.filter(F.col(id_column) >= min_id), id_column, "anti")


def _partition_values(spark: SparkSession, path: str, column: str) -> set[int]:
    return {
        int(folder.rpartition("=")[2]) for folder in glob(spark, f"{path}/{column}=*")
    }


class RunTable:
    """A table partitioned by `run_id`. Rewriting a run overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._empty = empty_frame(spark, schema)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        if not glob(self._spark, self._path):
            return self._empty
        df = self._spark.read.schema(self._schema).parquet(self._path)
        return df.select(*self._empty.columns)

    def replace(self, df: DataFrame, run_ids: Collection[int]) -> None:
        """Overwrite the given runs' partitions with `df`, clearing those with no rows in it."""
        runs_to_clear = _partition_values(
            self._spark, self._path, "run_id"
        ).intersection(run_ids)
        if runs_to_clear:
            runs_to_clear.difference_update(distinct_runs(df))
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite", partitionBy="run_id"
        )
        for run_id in runs_to_clear:
            self._empty.drop("run_id").write.parquet(
                f"{self._path}/run_id={run_id}", "overwrite"
            )


class BatchLog:
    """An append-only table of numbered batches, each committed atomically.

    Every write attempt uses its own directory and is committed only once Spark writes the
    `_SUCCESS` marker there, so nothing is ever overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._schema = f"{schema}, batch bigint"
        self._empty = empty_frame(spark, self._schema)
        self._complete: dict[int, str] = {}

    def folders(self, batch_ids: Collection[int] | None = None) -> dict[int, str]:
        """Map each committed batch in `batch_ids` (default: all) to its directory.

        Committed batches are immutable, so their paths are cached.
        """
        if batch_ids is None:
            batch_ids = _partition_values(self._spark, self._path, "batch")
        for batch in set(batch_ids).difference(self._complete):
            for marker in glob(
                self._spark, f"{self._path}/batch={batch}/attempt=*/_SUCCESS"
            ):
                self._complete[batch] = marker.removesuffix("/_SUCCESS")
        return {
            batch: self._complete[batch]
            for batch in batch_ids
            if batch in self._complete
        }

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self.folders())

    def append(
        self, df: DataFrame, batch: int | None = None, finish: bool = True
    ) -> None:
        """Write `df` as the given batch (default: the next one) unless it is already committed.

        With `finish=False` the files are left uncommitted, as if the job failed just before commit.
        """
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        if self.folders([batch]):
            return
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finish
        )
        writer.partitionBy(*self._partition_by).parquet(
            f"{self._path}/batch={batch}/attempt={uuid.uuid4().hex}"
        )

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Return the rows of the given batches (default: all)."""
        return self.read_numbered(batch_ids).drop("batch")

    def read_numbered(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's batch ID in the `batch` column."""
        folders = self.folders(batch_ids).values()
        if not folders:
            return self._empty
        reader = self._spark.read.schema(f"{self._schema}, attempt string")
        return (
            reader.option("basePath", self._path)
            .parquet(*folders)
            .select(*self._empty.columns)
        )


class StreamLog:
    """An append-only log of micro-batches 0, 1, 2, ..., with tiered compaction for fast reads.

    Every `fan_in` batches at one level are also written as a single batch at the next level. A
    read opens fewer than `fan_in` directories per level. Compacted rows are sorted by `order_by`
    to enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order_by: str,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._order_by, self._fan_in = order_by, fan_in
        self._levels = {0: BatchLog(spark, path, schema)}

    def append(self, df: DataFrame, batch: int) -> None:
        """Write the batch and any compactions it triggers, skipping those already committed."""
        self._level(0).append(df, batch)
        level, batch_count = 0, batch + 1
        while batch_count % self._fan_in == 0:
            compacted = self._read(
                level, range(batch_count - self._fan_in, batch_count)
            )
            level = level + 1
            batch_count = batch_count // self._fan_in
            self._level(level).append(
                compacted.orderBy(self._order_by), batch_count - 1
            )

    def read_batch(self, batch: int) -> DataFrame:
        """Return the rows of one batch."""
        return self._level(0).read([batch])

    def read_before(self, batch: int) -> DataFrame:
        """Return the table as it was before `batch`, as required to replay that batch."""
        parts, batch_count = [], batch
        while batch_count or not parts:
            parts.append(
                self._read(
                    len(parts),
                    range(batch_count - batch_count % self._fan_in, batch_count),
                )
            )
            batch_count //= self._fan_in
        return union_all(parts)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.read_before(max(self._level(0).batches(), default=-1) + 1)

    def _level(self, level: int) -> BatchLog:
        if level not in self._levels:
            path = f"{self._path}_merged/level={level}"
            self._levels[level] = BatchLog(self._spark, path, self._schema)
        return self._levels[level]

    def _read(self, level: int, batch_ids: Collection[int]) -> DataFrame:
        """Read batches at `level`, falling back to the level below for incomplete compactions."""
        log = self._level(level)
        uncompacted = set(batch_ids).difference(log.folders(batch_ids)) if level else ()
        child_ids = [
            batch * self._fan_in + i
            for batch in uncompacted
            for i in range(self._fan_in)
        ]
        return (
            log.read(batch_ids).union(self._read(level - 1, child_ids))
            if child_ids
            else log.read(batch_ids)
        )


class KeyedTable:
    """A table with one row per key, updated by upserts with increasing version numbers.

    An upsert writes only the changed rows, and replaying a version is a no-op. Every
    `compact_every` upserts, the table is compacted into a full snapshot to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._full = BatchLog(spark, f"{path}/full", schema)
        self._changes = BatchLog(spark, f"{path}/changes", f"{schema}, removed boolean")
        self._key = list(key)
        self._compact_every = compact_every

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been written yet."""
        return max(self._full.batches() + self._changes.batches(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the last version preceding `before`."""
        versions = self.versions(before)
        if "batch" not in versions.columns:
            return versions
        latest = top_n_per_key(versions, self._key, [F.desc("batch")], 1)
        return latest.filter("removed IS NOT TRUE").drop("batch", "removed")

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the rows of `read` plus some stale ones, as a scan that allows filter pushdown."""
        snapshot_ids, change_ids = (
            [batch for batch in log.batches() if before is None or batch < before]
            for log in (self._full, self._changes)
        )
        change_ids = [
            batch
            for batch in change_ids
            if not snapshot_ids or batch > snapshot_ids[-1]
        ]
        if not change_ids:
            return self._full.read(snapshot_ids[-1:])
        latest_snapshot = self._full.read_numbered(snapshot_ids[-1:])
        return union_all([latest_snapshot, self._changes.read_numbered(change_ids)])

    def upsert(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed` as one version. Keys must not overlap."""
        current_version = self.version()
        if current_version is None:
            self._full.append(df, version)
            return
        if version <= current_version:
            return
        if removed is not None:
            tombstones = removed.select(*self._key, F.lit(True).alias("removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(df, version)
        snapshot_id = self._full.batches()[-1]
        if (
            sum(batch > snapshot_id for batch in self._changes.batches())
            >= self._compact_every
        ):
            self._full.append(self.read(), version)

    def revise(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the rows in `old_df` with `new_df`, writing only the difference."""
        changed = new_df.subtract(old_df.select(*new_df.columns))
        self.upsert(changed, version, removed=old_df.join(new_df, self._key, "anti"))
