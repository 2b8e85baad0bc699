"""Aggregates over the full snapshot history whose size stays small as the history grows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import week_start
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.quantiles import compute_weighted_quantiles
from shelfwatch.operators.skew import join_dimension
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import sku_items, with_platform

# 2 ** 14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8 percent.
HLL_PRECISION = 14
# Keeps the count error for frequent SKUs below 0.0005 of the total row count.
MAX_TRACKED_SKUS = 4096
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sku_sketches(store: StoreTables) -> DataFrame:
    """Return the snapshot count and a mergeable HLL sketch of SKUs per platform and day."""
    return (
        store.status.groupBy("specs_id", F.expr("to_date(as_of) AS calendar_day"))
        .count()
        .join(with_platform(store.specs, store), "specs_id")
        .groupBy("platform", "calendar_day")
        .agg(
            *exprs(
                "sum(count) AS snapshots",
                f"hll_sketch_agg(specs_id, {HLL_PRECISION}) skus",
            )
        )
    )


def estimate_distinct_skus(
    sketches: DataFrame, periods: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct SKUs over trailing windows of `periods` days by merging daily sketches."""
    estimates = [
        f"""hll_sketch_estimate(hll_union_agg(skus) OVER (
                PARTITION BY platform ORDER BY unix_date(calendar_day)
                RANGE BETWEEN {days - 1:d} PRECEDING AND CURRENT ROW)) AS skus_{days}d"""
        for days in periods
    ]
    return sketches.selectExpr("platform", "calendar_day", "snapshots", *estimates)


def estimate_price_quantiles(store: StoreTables) -> DataFrame:
    """Compute price quantiles per brand and currency over all snapshots.

    Each SKU has few distinct prices, so pre-aggregating counts before the join reduces the data
    more than a sketch would after it. The resulting quantiles are exact.
    """
    counts = (
        store.status.filter("current_price > 0")
        .groupBy("specs_id", "current_price")
        .count()
    )
    counts_with_brand = join_dimension(
        counts,
        sku_items(store),
        ["specs_id"],
        spread_by=["current_price"],
        sample_from=store.status,
    )
    quantiles = compute_weighted_quantiles(
        counts_with_brand,
        ["brand", "currency"],
        "current_price",
        "count",
        PRICE_QUANTILES,
    )
    return quantiles.selectExpr(
        "brand",
        "currency",
        "total AS snapshots",
        "low AS min_price",
        "high AS max_price",
        *PRICE_QUANTILES,
    )


def find_hot_skus(status: DataFrame, share: float = 0.01) -> DataFrame:
    """Find SKUs with roughly `share` or more of a week's snapshots, using a frequent-items sketch.

    The threshold is 75% of `share`, so that sketch error neither drops a SKU that reaches
    `share` nor includes one below half of it.
    """
    threshold = 0.75 * share
    top_k = int(1 / threshold) + 1
    top_k_sql = f"approx_top_k(specs_id, {top_k}, {max(MAX_TRACKED_SKUS, 30 * top_k)}) AS frequent"
    return (
        status.groupBy(week_start("as_of").alias("week_start"))
        .agg(*exprs("count(*) AS week_snapshots", top_k_sql))
        .selectExpr(
            "week_start", "week_snapshots", "inline(frequent) AS (specs_id, estimate)"
        )
        .filter(f"estimate >= {threshold} * week_snapshots")
        .selectExpr(
            "week_start",
            "specs_id",
            "week_snapshots",
            "estimate AS estimated_snapshots",
        )
    )
