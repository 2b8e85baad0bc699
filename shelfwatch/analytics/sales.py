"""Reports on sale periods, inflated discounts and markdown outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import discount, on_sale
from shelfwatch.functions.times import HOUR_SECONDS, hours, seconds_between
from shelfwatch.operators.frames import exprs, global_max, union_all
from shelfwatch.operators.timeline import (
    Timeline,
    following,
    greatest_after,
    greatest_before,
    least_after,
    least_before,
    previous,
    total_before,
)
from shelfwatch.schemas import ITEM_KEY
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import (
    timeline_by_fetch_time,
    first_fetched,
    last_fetched,
    sku_items,
)


def sale_episodes(status: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive on-sale snapshots of a SKU."""
    # Gaps and islands: snapshots in one sale share the same count of earlier full-price snapshots.
    with_episodes = timeline_by_fetch_time(status).scan(
        status.withColumns({"on_sale": on_sale(), "discount": discount()}),
        episode=total_before("int(NOT on_sale)"),
        sale_price_before=previous("if(on_sale, current_price, NULL)"),
        next_time=following("as_of"),
    )
    return (
        with_episodes.filter("on_sale")
        .groupBy("specs_id", "episode")
        .agg(
            first_fetched("status_id").alias("first_status_id"),
            F.expr("min(as_of) AS started_at"),
            last_fetched("next_time").alias("ended_at"),
            *exprs(
                "count(*) AS snapshots",
                "min(current_price) AS lowest_price",
                "max(discount) AS max_discount",
                "count_if(current_price < sale_price_before) AS further_cuts",
                "bool_or(NOT in_stock) AS sold_out",
            ),
        )
        .drop("episode")
    )


def find_inflated_discounts(status: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return sale starts whose listed original price exceeds every price in the lookback window."""
    priced = status.filter("current_price > 0")
    columns = ["status_id", "specs_id", "as_of", "original_price", "current_price"]
    starts = materialize(
        timeline_by_fetch_time(status)
        .scan(priced, was_on_sale=previous(on_sale()))
        .filter(on_sale() & ~F.col("was_on_sale"))
        .select(*columns)
    )
    return (
        starts.join(
            _compute_lookback_price_range(priced, starts, lookback_days), "status_id"
        )
        .filter("original_price > prior_high")
        .selectExpr(
            "*",
            "1 - current_price / original_price AS claimed_discount",
            "1 - current_price / prior_high AS real_discount",
        )
    )


def _compute_lookback_price_range(
    priced: DataFrame, starts: DataFrame, days: int
) -> DataFrame:
    """Compute the min and max price in the `days` before each sale start, without a range join.

    Time is split into buckets of that length, so a lookback window spans a suffix of one bucket
    and a prefix of the next. Probe rows at both window bounds read the running min and max within
    their bucket. Probes have a null status_id and sort before snapshots with the same timestamp.
    """
    time_bucket = F.expr(f"floor(unix_date(to_date(as_of)) / {days:d})")
    bucketed = priced.withColumn("period", time_bucket)
    probes = starts.selectExpr(
        "specs_id",
        "status_id AS start_id",
        f"stack(2, as_of, true, as_of - INTERVAL {days:d} DAYS, false) AS (as_of, looks_back)",
    ).withColumn("period", time_bucket)
    scanned = Timeline(bucketed, ["specs_id", "period"], ["as_of", "status_id"]).scan(
        union_all([bucketed, probes]),
        high_before=greatest_before("current_price"),
        high_after=greatest_after("current_price"),
        low_before=least_before("current_price"),
        low_after=least_after("current_price"),
    )
    return (
        scanned.filter("start_id IS NOT NULL")
        .groupBy(F.expr("start_id AS status_id"))
        .agg(
            F.expr("max(if(looks_back, high_before, high_after)) AS prior_high"),
            F.expr("min(if(looks_back, low_before, low_after)) AS prior_low"),
        )
    )


def brand_sale_days(store: StoreTables, min_items: int = 3) -> DataFrame:
    """Return days on which at least half of a brand's fetched products were marked down."""
    markdown = (
        "if(current_price < price_before, 1 - current_price / price_before, NULL)"
    )
    sum_exprs = exprs("sum(markdowns) AS markdowns", "sum(cuts) AS cuts")
    timeline = timeline_by_fetch_time(store.status)
    priced = store.status.filter("current_price > 0")
    sku_days = (
        timeline.scan(priced, price_before=previous("current_price"))
        .groupBy(*timeline.slice_key, F.expr("to_date(as_of) AS sale_day"))
        .agg(*exprs(f"count({markdown}) AS markdowns", f"sum({markdown}) AS cuts"))
    )
    enriched = timeline.dealt(sku_days, "specs_id").join(sku_items(store), "specs_id")
    return (
        timeline.dealt(enriched, "sale_day", *ITEM_KEY)
        .groupBy("brand", "sale_day", *ITEM_KEY)
        .agg(*sum_exprs)
        .groupBy("brand", "sale_day")
        .agg(
            *exprs("count(*) AS items_seen", "count_if(markdowns > 0) AS items_cut"),
            *sum_exprs,
        )
        .filter(f"items_cut >= {min_items:d} AND 2 * items_cut >= items_seen")
        .selectExpr("* EXCEPT (cuts)", "cuts / markdowns AS mean_cut")
    )


def compute_markdown_outcomes(status: DataFrame, horizon_hours: int = 336) -> DataFrame:
    """Aggregate markdowns by depth and by their first outcome within `horizon_hours`."""
    timeline = timeline_by_fetch_time(status)
    offer = "struct(current_price, in_stock)"
    changes = timeline.scan(
        status.filter("current_price > 0"), before=previous(offer)
    ).filter(f"before != {offer}")
    has_full_horizon = F.col("as_of") <= global_max(status, "as_of") - hours(
        horizon_hours
    )
    within_horizon = f"next.as_of <= as_of + INTERVAL {horizon_hours:d} HOURS"
    depth = """CASE WHEN 4 * current_price <= 3 * before.current_price THEN 'deep'
        WHEN 8 * current_price <= 7 * before.current_price THEN 'medium' ELSE 'small' END"""
    outcome = """CASE WHEN next IS NULL THEN 'unchanged' WHEN NOT next.in_stock THEN 'sold_out'
        WHEN next.current_price < current_price THEN 'cheaper' ELSE 'dearer' END"""
    return (
        timeline.scan(changes, next=following("struct(current_price, in_stock, as_of)"))
        .filter(
            F.expr("in_stock AND current_price < before.current_price")
            & has_full_horizon
        )
        .withColumn("next", F.expr(f"if({within_horizon}, next, NULL)"))
        .groupBy(*exprs(f"{depth} AS depth", f"{outcome} AS outcome"))
        .agg(
            F.expr("count(*) AS markdowns"),
            F.avg(seconds_between("as_of", "next.as_of") / HOUR_SECONDS).alias(
                "mean_hours"
            ),
        )
        .selectExpr(
            "depth",
            "outcome",
            "markdowns",
            "markdowns / sum(markdowns) OVER (PARTITION BY depth) AS depth_share",
            "mean_hours",
        )
    )
