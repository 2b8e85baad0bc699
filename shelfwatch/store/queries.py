"""Store jobs over a data folder. Writes go to a new folder; input tables are never modified."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfwatch.operators.frames import exprs
from shelfwatch.schemas import ITEM_ATTRIBUTES, SKU_KEY
from shelfwatch.sources.files import write_new_table, scratch, staging, work_folder
from shelfwatch.sources.sinks import distinct_runs
from shelfwatch.sources.tables import read_store, read_table
from shelfwatch.store import (
    audit,
    migration,
    preview,
    repair,
    retention,
    rollback,
    views,
)
from shelfwatch.store.current_state import CurrentState
from shelfwatch.store.folder import FolderStore, create_working_copy
from shelfwatch.store.item_versions import ItemVersions
from shelfwatch.store.named import CatalogStore

_ID_RANGE = ("min(status_id) AS first_status_id", "max(status_id) AS last_status_id")


def store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a history without run ids to a new store, verify it, and summarize each run."""
    source = read_store(spark, data_dir)
    runs = read_table(spark, data_dir, "monitor_runs")
    store = FolderStore(spark, work_folder(spark, "store"))
    return migration.migrate(
        store, source._replace(status=source.status.drop("run_id")), runs
    )


def run_rollback(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Write a store excluding one run (default: second to last) and return the changed alerts."""
    tables = read_store(spark, data_dir)
    if run_id is None:
        run_id = next(iter(distinct_runs(tables.status)[-2:-1]), None)
    return rollback.roll_back_run(
        tables, run_id, FolderStore(spark, work_folder(spark, "store"))
    )


def observation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored platform and SKU ids, if any, for each pending observation."""
    observations = read_table(spark, data_dir, "sku_observations")
    return preview.observation_ids(observations, read_store(spark, data_dir))


def new_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown platforms in the pending observations, to catch typos before loading."""
    observations = read_table(spark, data_dir, "sku_observations")
    return preview.new_platforms(observations, read_store(spark, data_dir))


def new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in the pending observations that are not yet in the store."""
    observations = read_table(spark, data_dir, "sku_observations")
    return preview.new_items(observations, read_store(spark, data_dir))


def new_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new SKUs with the ids they will be assigned, classified as new item, color or size."""
    observations = read_table(spark, data_dir, "sku_observations")
    return preview.new_specs(observations, read_store(spark, data_dir))


def full_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history as a denormalized table partitioned by platform."""
    with staging(spark):
        history = views.full_status(read_store(spark, data_dir))
        published = write_new_table(
            history, work_folder(spark, "full_status"), "platform"
        )
    # Spark reads an empty partition value back as null.
    return published.fillna("", "platform")


def touched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history of the SKUs observed in the latest pending run."""
    observations = read_table(spark, data_dir, "sku_observations")
    return views.get_observed_sku_history(
        read_store(spark, data_dir), views.filter_latest_run(observations)
    )


def current_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest price and stock per SKU by seeding from history and upserting each run."""
    state = CurrentState(spark, work_folder(spark, "current_state"))
    state.update(
        read_store(spark, data_dir), read_table(spark, data_dir, "sku_observations")
    )
    return state.read()


def item_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each item's name, brand, currency and URL, run by run."""
    versions = ItemVersions(spark, work_folder(spark, "item_versions"))
    versions.update(
        read_store(spark, data_dir), read_table(spark, data_dir, "sku_observations")
    )
    return versions.read()


def duplicate_sku_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store with one id per SKU and report how each duplicate id was merged."""
    store = read_store(spark, data_dir)
    return repair.merge_duplicate_skus(
        store.specs, store.status, work_folder(spark, "repair")
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations, dangling references and implausible values, and save the bad rows."""
    return audit.audit(read_store(spark, data_dir), work_folder(spark, "audit"))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as one row per period of unchanged price and stock."""
    periods = retention.compact_history(read_table(spark, data_dir, "sku_status"))
    return write_new_table(periods, work_folder(spark, "compacted_history"))


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive snapshots older than 30 days and summarize both tiers by day."""
    tiers = retention.TieredHistory(spark, work_folder(spark, "history"))
    tiers.split(read_table(spark, data_dir, "sku_status"))
    return tiers.summary()
