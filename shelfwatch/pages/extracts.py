"""Individual parsing steps over a table of previously extracted page text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import parse_decimal
from shelfwatch.functions.text import strip
from shelfwatch.functions.urls import normalize_url
from shelfwatch.pages.shops import BUILT_IN


def _filter_supported_pages(extracts_df: DataFrame) -> DataFrame:
    return extracts_df.filter(F.col("platform").isin(BUILT_IN.names)).withColumn(
        "page", F.struct("*")
    )


def explode_variants(extracts_df: DataFrame) -> DataFrame:
    """Explode pages into one row per colour and size, splitting combined size and stock text."""
    entry = F.col("entry")
    entries_df = (
        extracts_df.selectExpr("*", "posexplode(colors) AS (color_pos, color_group)")
        .selectExpr(
            "*",
            "color_group.color",
            "posexplode(color_group.sizes) AS (size_pos, entry)",
        )
        .withColumn(
            "entry",
            BUILT_IN.by_platform(lambda shop: shop.size_entry(entry)).otherwise(entry),
        )
    )
    return entries_df.selectExpr(
        "extract_id",
        "color_pos",
        "size_pos",
        "platform",
        "target",
        "name",
        "brand",
        "as_of",
        "color",
        "entry.size",
        "entry.stock_text",
        "isnotnull(color) AND isnotnull(entry.size) AND isnotnull(entry.stock_text) AS complete",
    )


def select_prices(extracts_df: DataFrame) -> DataFrame:
    """Parse each page's original and current price, and record which price text was used."""
    price_texts = {shop.name: shop.price_texts(F.col("page")) for shop in BUILT_IN}
    prices_df = _filter_supported_pages(extracts_df).withColumns(
        {
            "original_price": strip(
                BUILT_IN.by_platform(lambda shop: price_texts[shop.name][0])
            ),
            "current_price": strip(
                BUILT_IN.by_platform(lambda shop: price_texts[shop.name][1])
            ),
        }
    )
    price_cols = ("original_price", "current_price")
    return prices_df.withColumns(
        {name: parse_decimal(F.col(name)) for name in price_cols}
    ).selectExpr(
        "extract_id",
        "platform",
        "if(regular_text IS NULL, 'sale', 'regular') AS basis",
        *price_cols,
        "original_price IS NOT NULL AND current_price IS NOT NULL AS readable",
    )


def identify_items(extracts_df: DataFrame) -> DataFrame:
    """Derive each page's item ID and normalised URL using its shop's rules."""
    page, target = F.col("page"), F.col("target")
    item_id = BUILT_IN.by_platform(
        lambda shop: shop.item_id(target, shop.id_on_page(page))
    )
    url = BUILT_IN.by_platform(lambda shop: shop.url(target))
    return _filter_supported_pages(extracts_df).select(
        "extract_id",
        "platform",
        strip(item_id).alias("item_id"),
        normalize_url(url).alias("url"),
    )
