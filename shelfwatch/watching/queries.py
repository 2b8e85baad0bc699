"""Watch list reports computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.pages.shops import ALL_PLATFORMS
from shelfwatch.sources.files import write_new_table, staging, work_folder
from shelfwatch.sources.tables import read_run_inputs, read_store, read_table
from shelfwatch.watching import affinity, coverage, fetch_plan, lists


def watchlist_expand(
    spark: SparkSession, data_dir: str, platform_choice: str = ALL_PLATFORMS
) -> DataFrame:
    """Explode the selected platforms' watch lists into one row per target for the fetcher."""
    return lists.expand_watch_lists(
        read_table(spark, data_dir, "watch_lists"), platform_choice
    )


def url_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize watched URLs to identify invalid URLs and variants of the same URL."""
    return lists.find_url_variants(read_table(spark, data_dir, "watch_lists"))


def fetch_addresses(
    spark: SparkSession, data_dir: str, platform_choice: str = ALL_PLATFORMS
) -> DataFrame:
    """Return each valid watched target with its URL and watcher count (the fetch priority)."""
    return fetch_plan.resolve_fetch_urls(
        read_table(spark, data_dir, "watch_lists"), platform_choice
    )


def run_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the targets and URLs that each pending run should fetch, partitioned by run."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("watch_lists", "monitor_runs", "sku_status")
    )
    with staging(spark):
        return write_new_table(
            fetch_plan.build_run_fetch_list(*tables),
            work_folder(spark, "fetches"),
            "run_id",
        )


def polling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's polling interval from its historical change frequency."""
    store = read_store(spark, data_dir)
    return fetch_plan.estimate_polling_intervals(store.specs, store.status)


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch coverage by matching each pending run's watched targets to captured pages."""
    return coverage.compute_fetch_coverage(*read_run_inputs(spark, data_dir))


def stale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watched targets with no snapshot in the last 3 days (dead links, silent failures)."""
    watch_lists = read_table(spark, data_dir, "watch_lists")
    return coverage.find_stale_targets(watch_lists, read_store(spark, data_dir))


def co_watched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-watched products for each watched product."""
    return affinity.co_watched_targets(read_table(spark, data_dir, "watch_lists"))
