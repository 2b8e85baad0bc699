"""Price and stock reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analytics import (
    alternatives,
    indexes,
    offers,
    prices,
    sales,
    sketches,
    stock,
)
from shelfwatch.sources.files import write_new_table, work_folder
from shelfwatch.sources.tables import read_store, read_table


def record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots where an in-stock SKU reached a new all-time low price."""
    return prices.find_record_lows(read_table(spark, data_dir, "sku_status"))


def price_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices far enough from the SKU's median to indicate typos or extraction errors."""
    return prices.find_price_outliers(read_table(spark, data_dir, "sku_status"))


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's weekly OHLC prices for charting."""
    return prices.compute_weekly_ohlc(read_table(spark, data_dir, "sku_status"))


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every SKU's price and stock as of each month start."""
    return prices.get_catalog_at_month_starts(read_table(spark, data_dir, "sku_status"))


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale period with its start, end, discount depth and whether the SKU sold out."""
    return sales.sale_episodes(read_table(spark, data_dir, "sku_status"))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose listed original price exceeds every price in the preceding 30 days."""
    return sales.find_inflated_discounts(read_table(spark, data_dir, "sku_status"))


def brand_sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start dates of brand-wide sales."""
    return sales.brand_sale_days(read_store(spark, data_dir))


def markdown_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outcomes within two weeks of small, medium and deep markdowns."""
    return sales.compute_markdown_outcomes(read_table(spark, data_dir, "sku_status"))


def top_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's ten most discounted products that are currently in stock."""
    return offers.find_top_discounts(read_store(spark, data_dir))


def cross_platform_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently cheapest platform for each variant sold on several platforms."""
    return offers.find_cross_platform_price_gaps(read_store(spark, data_dir))


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the latest catalog at four aggregation levels."""
    return offers.build_catalog_rollup(read_store(spark, data_dir))


def in_stock_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three alternatives of the same brand and size for each out-of-stock SKU."""
    return alternatives.find_in_stock_alternatives(read_store(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly chained price index for each platform."""
    return indexes.compute_chained_index(read_store(spark, data_dir))


def assortment_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly price index fitted jointly over all weeks to avoid chain drift."""
    return indexes.compute_assortment_adjusted_index(
        read_table(spark, data_dir, "sku_status")
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout with its duration and the SKU's price at restock."""
    return stock.find_stockout_episodes(read_table(spark, data_dir, "sku_status"))


def restock_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to restock per brand, treating ongoing stockouts as right-censored."""
    return stock.estimate_restock_survival(read_store(spark, data_dir))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales velocity and remaining days of supply for low-stock SKUs."""
    return stock.compute_sell_through(read_table(spark, data_dir, "sku_status"))


def size_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all, some or no sizes are in stock per product and colour."""
    store = read_store(spark, data_dir)
    return stock.compute_size_availability(store.specs, store.status)


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's daily in-stock rate, filling gaps left by missed fetches."""
    return stock.daily_availability(read_store(spark, data_dir))


def approx_skus_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per platform and estimate distinct SKUs over 1, 7 and 28 days."""
    daily_sketches = sketches.build_daily_sku_sketches(read_store(spark, data_dir))
    return sketches.estimate_distinct_skus(
        write_new_table(daily_sketches, work_folder(spark, "sku_sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price quantiles over the full history."""
    return sketches.estimate_price_quantiles(read_store(spark, data_dir))


def approx_hot_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that account for at least 1% of a week's fetches."""
    return sketches.find_hot_skus(read_table(spark, data_dir, "sku_status"))
