"""Find alternatives to out-of-stock SKUs using sorted scans instead of a pairwise self-join.

SKUs are grouped by platform, brand, currency and size. Each group is sorted by both ascending
and descending price, and searched forward from each out-of-stock SKU's price in both orders.

The search must skip other ids with the same item and colour, and their number is unbounded.
In-stock SKUs are therefore split into *streaks* of consecutive rows with the same item and
colour. Streaks to skip are never adjacent, so the n nearest alternatives are among the next n
SKUs or the first n rows of each of the next 2n streaks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analytics.offers import get_latest_run_snapshots
from shelfwatch.operators.frames import prefix_columns
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import join_dimension
from shelfwatch.operators.timeline import Timeline, greatest_before, total_before
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import sku_items

_GROUP_KEY = ["platform_id", "brand", "currency", "size"]
_PARTITION_KEY = [*_GROUP_KEY, "direction"]
_SKU_COLUMNS = ["specs_id", "item_id", "color", "price"]


def find_in_stock_alternatives(store: StoreTables, top_n: int = 3) -> DataFrame:
    """For each currently out-of-stock SKU, return the closest-priced in-stock SKUs in its group."""
    ranked_skus = _rank_by_price(store)
    available = ranked_skus.filter("in_stock")
    streak_heads = top_n_per_key(
        available, [*_PARTITION_KEY, "streak"], ["place"], top_n
    )
    # `place` starts at 0 and `streak` at 1, so negating `streak` avoids join key collisions.
    lookup = available.selectExpr(
        *_PARTITION_KEY, *_SKU_COLUMNS, "place AS slot"
    ).union(streak_heads.selectExpr(*_PARTITION_KEY, *_SKU_COLUMNS, "-streak AS slot"))
    probe_slots = f"""concat(sequence(place, place + {top_n - 1:d}),
                        sequence(-streak - 1, -streak - {2 * top_n:d}))"""
    probes = ranked_skus.filter("NOT in_stock").selectExpr(
        *_PARTITION_KEY, *_SKU_COLUMNS, f"explode({probe_slots}) AS slot"
    )
    join_key = [*_PARTITION_KEY, "slot"]
    candidates = (
        join_dimension(
            probes,
            prefix_columns(lookup, "other_", join_key),
            join_key,
            spread_by=["specs_id"],
        )
        .filter("item_id != other_item_id OR color != other_color")
        .selectExpr(
            "specs_id",
            "price",
            "other_specs_id AS alternative_id",
            "other_price AS alternative_price",
            "item_id = other_item_id AS same_item",
        )
        .distinct()
    )
    order_by = [F.expr("abs(price - alternative_price)"), "alternative_id"]
    top_candidates = top_n_per_key(candidates, ["specs_id"], order_by, top_n, "choice")
    return top_candidates.select("specs_id", "choice", *candidates.columns[1:])


def _rank_by_price(store: StoreTables) -> DataFrame:
    """Return each SKU in both sort orders, with its preceding in-stock count and streak number."""
    skus = materialize(
        get_latest_run_snapshots(store.status)
        .filter("current_price > 0")
        .withColumnRenamed("current_price", "price")
        .join(sku_items(store), "specs_id")
        .selectExpr(
            *_GROUP_KEY, *_SKU_COLUMNS, "in_stock", "explode(array(1, -1)) AS direction"
        )
        .withColumn("distance", F.expr("direction * price"))
    )
    timeline = Timeline(skus, _PARTITION_KEY, ["distance", "in_stock", "specs_id"])
    with_previous = timeline.scan(
        skus,
        neighbour=greatest_before(
            "if(in_stock, struct(distance, specs_id, item_id, color), NULL)"
        ),
    )
    is_streak_start = "int(in_stock AND NOT (neighbour.item_id <=> item_id AND neighbour.color <=> color))"
    with_counts = timeline.scan(
        with_previous,
        place=total_before("int(in_stock)"),
        opened=total_before(is_streak_start),
    )
    return materialize(
        with_counts.selectExpr(
            *_PARTITION_KEY,
            *_SKU_COLUMNS,
            "in_stock",
            "place",
            f"opened + {is_streak_start} AS streak",
        )
    )
