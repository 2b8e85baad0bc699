"""Group listings into product families by exact matches on URL, name or item ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import fold
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import join_dimension
from shelfwatch.sources.files import materialize

_LINK_KEYS_SQL = """array_compact(array(
    if(url != '', array('url', url), NULL),
    if(name != '', array('name', brand, name), NULL),
    if(item.item_id != '', array('id', brand, item.item_id), NULL)))"""


def build_product_families(items: DataFrame) -> DataFrame:
    """Return each item's family ID (its minimum member key), family size and platform count.

    Items are linked by URL, or within a brand by normalised name or item ID. Items sharing a
    link key are connected to the minimum item for that key instead of generating all pairs.
    """
    normalised = materialize(
        items.select(
            F.expr("struct(platform_id, item_id) AS item"),
            "url",
            fold("brand").alias("brand"),
            fold("name").alias("name"),
        ).distinct()
    )
    links = normalised.selectExpr("item", f"explode({_LINK_KEYS_SQL}) AS link")
    hubs = links.groupBy("link").agg(F.expr("min(item) AS hub"))
    edges = join_dimension(links, hubs, ["link"], spread_by=["item"]).selectExpr(
        "item AS a", "hub AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "item")
    families = components.groupBy("component").agg(
        *exprs("min(item) AS family", "count(*) AS members"),
        F.expr("count(DISTINCT item.platform_id) AS platforms"),
    )
    item_families = join_dimension(
        components, families, ["component"], spread_by=["item"]
    )
    return (
        normalised.select("item")
        .distinct()
        .join(item_families, "item", "left")
        .selectExpr(
            "item.*",
            "coalesce(family, item).platform_id AS family_platform_id",
            "coalesce(family, item).item_id AS family_item_id",
            "coalesce(members, 1) AS family_size",
            "coalesce(platforms, 1) AS family_platforms",
        )
    )
