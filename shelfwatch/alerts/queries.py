"""Alert jobs over a data directory. Writes go to a new subdirectory of the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.alerts import cooldown, fan_out, quality
from shelfwatch.sources.files import materialize, write_new_table, staging, work_folder
from shelfwatch.sources.sinks import RunTable
from shelfwatch.sources.tables import read_store, read_table
from shelfwatch.store.views import get_max_id


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes sent under a 48-hour cooldown per SKU, with suppressed change counts."""
    return cooldown.apply_cooldown(read_table(spark, data_dir, "sku_status"))


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs seen only once: new listings that raise no alert or one-off extraction errors."""
    return quality.find_single_snapshot_skus(read_store(spark, data_dir))


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots stored after newer ones, which can trigger alerts on stale state."""
    return quality.find_late_snapshots(read_table(spark, data_dir, "sku_status"))


def masked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real changes that raised no alert because one run captured the SKU several times."""
    return quality.find_masked_changes(read_table(spark, data_dir, "sku_status"))


def vanished_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants removed from pages that are still fetched. Removals never raise an alert."""
    store = read_store(spark, data_dir)
    return quality.find_delisted_skus(store.specs, store.status)


def flapping_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that cause alert noise by changing availability four or more times in a week."""
    return quality.find_flapping_skus(read_table(spark, data_dir, "sku_status"))
