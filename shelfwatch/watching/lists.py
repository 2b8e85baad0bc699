"""Parse watch lists and extract their targets."""

import tomllib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import strip
from shelfwatch.functions.urls import normalize_url
from shelfwatch.operators.frames import local_frame
from shelfwatch.operators.skew import to_single_partition, join_dimension
from shelfwatch.pages.shops import ALL_PLATFORMS, BUILT_IN, Shops
from shelfwatch.schemas import TARGET_KEY, WATCH_LISTS


def watch_lists_from_toml(
    spark: SparkSession, text: str, watcher_id: int = 1
) -> DataFrame:
    """Parse one watcher's lists from TOML with a section per platform containing `run_args`."""
    sections = enumerate(tomllib.loads(text).items(), 1)
    rows = [
        (n, watcher_id, platform, section["run_args"])
        for n, (platform, section) in sections
    ]
    return local_frame(spark, rows, WATCH_LISTS)


def explode_list_entries(watch_lists: DataFrame) -> DataFrame:
    """Return one row per list element with its position, keeping nulls and duplicates."""
    return watch_lists.selectExpr(
        "list_id",
        "watcher_id",
        "platform",
        "posexplode(run_args) AS (target_pos, target)",
    )


def watched_targets(watch_lists: DataFrame) -> DataFrame:
    """Return the distinct non-null targets per platform, with their `listings` count."""
    entries = explode_list_entries(to_single_partition(watch_lists)).filter(
        "target IS NOT NULL"
    )
    return entries.groupBy(*TARGET_KEY).agg(F.expr("count(*) AS listings"))


def _is_watched_by_id(shops: Shops) -> Column:
    return F.col("platform").isin([shop.name for shop in shops if shop.watched_by_id])


def watched_product_key(shops: Shops = BUILT_IN) -> Column:
    """Return the join key for a `target`: an item ID or normalised URL, depending on platform."""
    return F.when(_is_watched_by_id(shops), strip("target")).otherwise(
        normalize_url("target")
    )


def stored_product_key(shops: Shops = BUILT_IN) -> Column:
    """Return the join key that matches a stored item to `watched_product_key`."""
    return F.when(_is_watched_by_id(shops), F.col("item_id")).otherwise(F.col("url"))


def expand_watch_lists(
    watch_lists: DataFrame,
    platform_choice: str = ALL_PLATFORMS,
    shops: Shops = BUILT_IN,
) -> DataFrame:
    """Return the selected platforms' list entries. Filter on `is_first` to deduplicate targets."""
    entries = explode_list_entries(
        watch_lists.filter(F.col("platform").isin(shops.choose(platform_choice).names))
    )
    first_occurrences = (
        entries.filter("target IS NOT NULL")
        .groupBy(*TARGET_KEY)
        .agg(F.expr("min(struct(list_id, target_pos)) AS first"))
        .selectExpr("first.*", "true AS is_first")
    )
    # Join on position, which is unique, rather than on target, which can be heavily skewed.
    return entries.join(
        first_occurrences, ["list_id", "target_pos"], "left"
    ).selectExpr(
        "list_id",
        "target_pos",
        "watcher_id",
        *TARGET_KEY,
        "is_first IS TRUE AS is_first"
    )


def find_url_variants(watch_lists: DataFrame, shops: Shops = BUILT_IN) -> DataFrame:
    """Return each raw watched URL, its normalised form, and how many variants share that form."""
    targets = (
        explode_list_entries(watch_lists.filter(~_is_watched_by_id(shops)))
        .filter("target IS NOT NULL")
        .groupBy("target")
        .agg(F.expr("count(*) AS listings"))
        .withColumn("url", normalize_url("target"))
    )
    variant_counts = targets.groupBy("url").agg(F.expr("count(*) AS spellings"))
    with_counts = join_dimension(
        targets, variant_counts, ["url"], "left", spread_by=["target"]
    )
    return with_counts.select("target", "url", "listings", "spellings")
