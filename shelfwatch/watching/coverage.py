"""Fetch coverage and data freshness checks for watched targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import hours
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.skew import broadcast_if_small, join_dimension
from shelfwatch.pages.shops import ALL_PLATFORMS, BUILT_IN, Shops
from shelfwatch.schemas import ITEM_KEY, TARGET_KEY
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import with_platform
from shelfwatch.watching.lists import (
    stored_product_key,
    explode_list_entries,
    watched_product_key,
    watched_targets,
)


def compute_fetch_coverage(
    watch_lists: DataFrame,
    captures: DataFrame,
    runs: DataFrame,
    shops: Shops = BUILT_IN,
) -> DataFrame:
    """Classify each expected target as captured, failed or missing, for every run with captures."""
    choice = F.col("platform_choice")
    platforms = F.when(choice == ALL_PLATFORMS, F.lit(shops.names)).otherwise(
        F.array(choice)
    )
    run_platforms = runs.join(
        captures.select("run_id").distinct(), "run_id", "semi"
    ).select("run_id", F.explode(platforms).alias("platform"))
    expected = watched_targets(watch_lists).join(
        broadcast_if_small(run_platforms), "platform"
    )
    join_key = ["run_id", *TARGET_KEY]
    fetched = (
        captures.selectExpr(
            *join_key, "capture_id", "bigint(length(html)) AS html_chars"
        )
        .distinct()
        .groupBy(*join_key)
        .agg(
            *exprs(
                "count(*) AS captures",
                "max(capture_id) AS last_capture_id",
                "max_by(html_chars, capture_id) AS html_chars",
                "if(count(html_chars) = 0, 'failed', 'captured') AS outcome",
            )
        )
    )
    return expected.join(fetched, join_key, "left").fillna(
        {"captures": 0, "outcome": "missing"}
    )


def find_stale_targets(
    watch_lists: DataFrame, store: StoreTables, max_age_hours: int = 72
) -> DataFrame:
    """Return watched targets with no recent snapshot, as `not_stored`, `no_history` or `stale`."""
    last_seen = F.expr("max(last_seen) AS last_seen")
    item_last_seen = (
        store.status.groupBy("specs_id")
        .agg(F.expr("max(as_of) AS last_seen"))
        .join(store.specs, "specs_id")
        .groupBy(*ITEM_KEY)
        .agg(last_seen)
    )
    item_urls = store.items.select(*ITEM_KEY, "url").distinct()
    stored = (
        with_platform(
            join_dimension(
                item_urls, item_last_seen, ITEM_KEY, "left", spread_by=["url"]
            ),
            store,
        )
        .groupBy("platform", stored_product_key().alias("product"))
        .agg(
            last_seen,
            F.expr("if(count(last_seen) = 0, 'no_history', 'stale') AS problem"),
        )
    )
    targets = (
        explode_list_entries(watch_lists)
        .filter("target IS NOT NULL")
        .groupBy(*TARGET_KEY)
        .agg(F.expr("count(DISTINCT watcher_id) AS watchers"))
        .withColumn("product", watched_product_key())
    )
    freshness_cutoff = global_max(store.status, "as_of") - hours(max_age_hours)
    return (
        join_dimension(
            targets, stored, ["platform", "product"], "left", spread_by=["target"]
        )
        .filter(F.isnull("last_seen") | (F.col("last_seen") < freshness_cutoff))
        .selectExpr(
            *TARGET_KEY,
            "nvl(problem, 'not_stored') AS problem",
            "last_seen",
            "watchers"
        )
    )
