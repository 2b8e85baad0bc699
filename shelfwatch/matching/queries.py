"""Product matching queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.matching import families, match_model, similar_names
from shelfwatch.sources.tables import read_store, read_table


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same product across shops, relistings and renames."""
    return families.build_product_families(read_table(spark, data_dir, "shop_items"))


def similar_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-brand listing pairs with near-duplicate names, e.g. differing by an added tag."""
    return similar_names.find_similar_item_names(
        read_table(spark, data_dir, "shop_items")
    )


def item_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that two listings with different names are the same product."""
    return match_model.match_listings(read_store(spark, data_dir))
