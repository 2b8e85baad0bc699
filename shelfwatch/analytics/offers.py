"""Reports on current offers, based on each SKU's latest snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import discount
from shelfwatch.functions.text import fold
from shelfwatch.functions.times import hours
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.quantiles import compute_weighted_quantiles
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import latest_snapshots, sku_catalog


def get_latest_run_snapshots(status: DataFrame) -> DataFrame:
    """Return each SKU's latest snapshot if it belongs to the latest run."""
    return latest_snapshots(status).filter(
        F.col("run_id") == global_max(status, "run_id")
    )


def find_top_discounts(store: StoreTables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most discounted in-stock products per brand, each with its best offer."""
    offer = "struct(specs_id, original_price, current_price, discount)"
    items = (
        get_latest_run_snapshots(store.status)
        .withColumn("discount", discount())
        .filter("in_stock AND discount IS NOT NULL")
        .join(sku_catalog(store), "specs_id")
        .groupBy("brand", "platform", "item_id", "name")
        .agg(
            *exprs(
                f"min_by({offer}, struct(-discount, specs_id)) AS best",
                "count(*) AS offers",
            )
        )
        .select("brand", "platform", "item_id", "name", "best.*", "offers")
    )
    ranked = top_n_per_key(
        items, ["brand"], [F.desc("discount"), "specs_id"], top_n, "brand_rank"
    )
    return ranked.select("brand", "brand_rank", *items.columns[1:])


def find_cross_platform_price_gaps(
    store: StoreTables, max_age_hours: int = 72
) -> DataFrame:
    """Return variants in stock on several platforms, with the lowest and highest platform price."""
    is_fresh = F.col("as_of") >= global_max(store.status, "as_of") - hours(
        max_age_hours
    )
    normalised_keys = {
        f"{name}_key": fold(name) for name in ("brand", "name", "color", "size")
    }
    variant_key = [*normalised_keys, "currency"]
    return (
        latest_snapshots(store.status)
        .filter(F.expr("in_stock AND current_price > 0") & is_fresh)
        .join(sku_catalog(store), "specs_id")
        .withColumns(normalised_keys)
        .groupBy(*variant_key, "platform")
        .agg(F.expr("min(struct(current_price AS price, specs_id, platform)) AS offer"))
        .groupBy(*variant_key)
        .agg(
            *exprs(
                "count(*) AS platforms",
                "min(offer).platform AS best_platform",
                "min(offer).specs_id AS best_specs_id",
                "min(offer).price AS best_price",
                "max(offer.price) AS worst_price",
            )
        )
        .filter("platforms > 1")
    )


def build_catalog_rollup(store: StoreTables) -> DataFrame:
    """Aggregate assortment, availability and discounts by platform, brand, both, and overall."""
    skus = materialize(
        latest_snapshots(store.status)
        .join(sku_catalog(store), "specs_id")
        .withColumn("discount", discount())
        .select("platform", "brand", "item_id", "in_stock", "current_price", "discount")
    )
    # Use a struct as a null-safe join key, since its null fields compare equal.
    grouping_key = F.expr(
        """explode(array(
            struct('platform_brand' AS grain, platform, brand),
            struct('platform' AS grain, platform, string(NULL) AS brand),
            struct('brand' AS grain, string(NULL) AS platform, brand),
            struct('total' AS grain, string(NULL) AS platform, string(NULL) AS brand)))"""
    )
    metrics = (
        skus.groupBy("platform", "brand", "item_id")
        .agg(
            *exprs("count(*) AS skus", "count_if(in_stock) AS in_stock_skus"),
            *exprs("count(discount) AS sale_skus", "sum(discount) AS discounts"),
        )
        .withColumn("cell", grouping_key)
        .groupBy("cell")
        .agg(
            F.expr("count(*) AS item_count"),
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("skus", "in_stock_skus", "sale_skus")
                )
            ),
            F.expr("try_divide(sum(discounts), sum(sale_skus)) AS mean_discount"),
        )
    )
    medians = compute_weighted_quantiles(
        skus.withColumn("cell", grouping_key), ["cell"], "current_price"
    )
    return metrics.join(
        medians.selectExpr("cell", "median AS median_price"), "cell"
    ).selectExpr("cell.*", "* EXCEPT (cell)")
