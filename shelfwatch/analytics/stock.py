"""Availability analytics: stock-outs, restock times and sell-through rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import discount, on_sale, units_left
from shelfwatch.functions.times import DAY_SECONDS, HOUR_SECONDS, seconds_between
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.timeline import following, previous, total_before
from shelfwatch.schemas import ITEM_KEY, SPEC_KEY
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import (
    timeline_by_fetch_time,
    first_fetched,
    last_fetched,
    latest_snapshots,
    newest,
    sku_items,
    with_platform,
)


def _find_stockout_intervals(status: DataFrame) -> DataFrame:
    """Find stock-outs. `ended_at` is the restock time, or the last snapshot time if ongoing."""
    # Gaps and islands: the running count of in-stock snapshots is constant within a stock-out.
    with_episodes = timeline_by_fetch_time(status).scan(
        status,
        episode=total_before("int(in_stock)"),
        price_before=previous("current_price"),
        next=following("struct(as_of AS restocked_at, current_price AS price_after)"),
    )
    return (
        with_episodes.filter("NOT in_stock")
        .groupBy("specs_id", "episode")
        .agg(
            first_fetched("struct(status_id AS first_status_id, price_before)").alias(
                "opening"
            ),
            last_fetched("next").alias("closing"),
            *exprs(
                "count(*) AS snapshots",
                "min(as_of) AS started_at",
                "max(as_of) AS last_seen",
            ),
        )
        .selectExpr(
            "specs_id",
            "started_at",
            "snapshots",
            "opening.*",
            "closing.*",
            "coalesce(closing.restocked_at, last_seen) AS ended_at",
        )
    )


def find_stockout_episodes(status: DataFrame) -> DataFrame:
    """Return one row per SKU stock-out, with the prices before and after it."""
    return _find_stockout_intervals(status).select(
        "specs_id",
        "first_status_id",
        "started_at",
        "restocked_at",
        "snapshots",
        "price_before",
        "price_after",
        (seconds_between("started_at", "ended_at") / HOUR_SECONDS).alias("hours_out"),
    )


def compute_restock_waits(status: DataFrame) -> DataFrame:
    """Return stock-outs with an observed start. `restocked_at` is null for ongoing ones."""
    return _find_stockout_intervals(status).filter("price_before IS NOT NULL")


def estimate_restock_survival(store: StoreTables) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a SKU is still sold out, per brand and days out."""
    survival_window = Window.partitionBy("brand").orderBy("wait_days")
    at_risk_window = "OVER (PARTITION BY brand ORDER BY wait_days DESC)"
    return (
        compute_restock_waits(store.status)
        .groupBy(
            "specs_id",
            F.expr("datediff(to_date(ended_at), to_date(started_at)) wait_days"),
        )
        .agg(*exprs("count(*) AS waits", "count(restocked_at) AS restocked"))
        .join(sku_items(store), "specs_id")
        .groupBy("brand", "wait_days")
        .agg(*exprs("sum(waits) AS waits", "sum(restocked) AS restocked"))
        .selectExpr(
            "brand",
            "wait_days",
            f"sum(waits) {at_risk_window} AS at_risk",
            "restocked",
            "waits - restocked AS censored",
        )
        .withColumn(
            "still_out",
            F.product(F.expr("1 - restocked / at_risk")).over(survival_window),
        )
    )


def compute_inventory_deltas(status: DataFrame) -> DataFrame:
    """Return each snapshot's `units`, with units `sold` and `seconds` since the previous one.

    `sold` and `seconds` are null unless a known, positive inventory count stayed the same or
    decreased. `discount_before` is the previous snapshot's discount.
    """
    with_previous = timeline_by_fetch_time(status).scan(
        status.withColumns({"units": units_left(), "discount": discount()}),
        before=previous("struct(units, discount, as_of)"),
    )
    is_valid_delta = F.expr("before.units > 0 AND units <= before.units")
    return with_previous.select(
        "specs_id",
        "status_id",
        "as_of",
        "units",
        F.when(is_valid_delta, F.expr("bigint(before.units) - units")).alias("sold"),
        F.when(is_valid_delta, seconds_between("before.as_of", "as_of")).alias(
            "seconds"
        ),
        F.expr("coalesce(before.discount, 0) AS discount_before"),
    )


def compute_sell_through(status: DataFrame) -> DataFrame:
    """Compute the daily sales rate and days of supply for SKUs with known, positive inventory."""
    return (
        compute_inventory_deltas(status)
        .groupBy("specs_id")
        .agg(
            last_fetched("units").alias("units_left"),
            F.expr("coalesce(sum(sold), 0) AS units_sold"),
            F.expr(f"coalesce(sum(seconds), 0) / {DAY_SECONDS} AS selling_days"),
        )
        .filter("units_left > 0")
        .withColumn("units_per_day", F.try_divide("units_sold", "selling_days"))
        .withColumn("days_left", F.try_divide("units_left", "units_per_day"))
    )


def compute_size_availability(specs: DataFrame, status: DataFrame) -> DataFrame:
    """List the in-stock and sold-out sizes for each product and colour."""

    def list_sizes_sql(condition: str) -> str:
        return f"listagg(size, '|') WITHIN GROUP (ORDER BY size) FILTER (WHERE {condition})"

    size_run = "CASE sizes_in_stock WHEN sizes THEN 'full' WHEN 0 THEN 'gone' ELSE 'broken' END"
    return (
        latest_snapshots(status)
        .join(specs, "specs_id")
        .groupBy(*SPEC_KEY)
        .agg(*newest("in_stock"))
        .groupBy(*ITEM_KEY, "color")
        .agg(
            *exprs("count(*) AS sizes", "count_if(in_stock) AS sizes_in_stock"),
            F.expr(f"{list_sizes_sql('in_stock')} AS available"),
            F.expr(f"{list_sizes_sql('NOT in_stock')} AS sold_out"),
        )
        .withColumn("size_run", F.expr(size_run))
    )


def daily_availability(store: StoreTables, max_fill_days: int = 3) -> DataFrame:
    """Count in-stock and on-sale SKUs per platform and day.

    A SKU's end-of-day state is forward-filled for up to `max_fill_days` days without a fetch.
    """
    next_fetch_day = "lead(fetch_day) OVER (PARTITION BY specs_id ORDER BY fetch_day)"
    last_day = F.least(
        *exprs(f"fetch_day + {max_fill_days:d}", f"{next_fetch_day} - 1"),
        F.to_date(global_max(store.status, "as_of")),
    )
    return (
        store.status.withColumn("on_sale", on_sale())
        .groupBy("specs_id", F.expr("to_date(as_of) AS fetch_day"))
        .agg(last_fetched("struct(in_stock, on_sale)").alias("state"))
        .withColumn("last_day", last_day)
        .join(with_platform(store.specs, store), "specs_id")
        .withColumn(
            "age", F.expr("explode(sequence(0, datediff(last_day, fetch_day)))")
        )
        .groupBy("platform", F.expr("fetch_day + age AS calendar_day"))
        .agg(
            *exprs("count(*) AS skus", "count_if(age > 0) AS carried_skus"),
            F.expr("count_if(state.in_stock) AS in_stock_skus"),
            F.expr("count_if(state.on_sale) AS sale_skus"),
        )
        .withColumn("in_stock_share", F.expr("in_stock_skus / skus"))
    )
