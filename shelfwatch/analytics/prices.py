"""Price history reports per SKU."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import week_start
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.quantiles import compute_weighted_quantiles
from shelfwatch.operators.skew import join_dimension
from shelfwatch.operators.timeline import greatest_before, least_before
from shelfwatch.schemas import STATE_FIELDS
from shelfwatch.sources.files import materialize
from shelfwatch.store.views import timeline_by_fetch_time, first_fetched, last_fetched


def find_record_lows(status: DataFrame) -> DataFrame:
    """Return in-stock snapshots priced below all of the SKU's earlier positive prices."""
    scanned = timeline_by_fetch_time(status).scan(
        status.filter("current_price > 0"),
        previous_low=least_before("current_price"),
        previous_high=greatest_before("current_price"),
    )
    return scanned.filter("in_stock AND current_price < previous_low").selectExpr(
        "status_id",
        "specs_id",
        "as_of",
        "current_price",
        "previous_low",
        "previous_high",
        "1 - current_price / previous_low AS saving",
    )


def find_price_outliers(
    status: DataFrame, factor: int = 5, min_snapshots: int = 5
) -> DataFrame:
    """Return snapshots priced more than `factor` times above or below their SKU's median."""
    outlier_skus = materialize(
        compute_weighted_quantiles(status, ["specs_id"], "current_price")
        .filter(f"total >= {min_snapshots:d} AND median > 0")
        .filter(f"high > {factor} * median OR {factor} * low < median")
        .selectExpr("specs_id", "median AS median_price")
    )
    direction = f"""CASE WHEN current_price > {factor} * median_price THEN 'high'
        WHEN {factor} * current_price < median_price THEN 'low' END AS direction"""
    return (
        join_dimension(status, outlier_skus, ["specs_id"], spread_by=["status_id"])
        .selectExpr(
            "status_id", "specs_id", "as_of", "current_price", "median_price", direction
        )
        .filter("direction IS NOT NULL")
    )


def compute_weekly_ohlc(status: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per SKU and week."""
    ohlc = status.groupBy("specs_id", week_start("as_of").alias("week_start")).agg(
        first_fetched("current_price").alias("open_price"),
        *exprs("max(current_price) AS high_price", "min(current_price) AS low_price"),
        last_fetched("current_price").alias("close_price"),
        *exprs("count(*) AS snapshots", "count_if(in_stock) AS in_stock_snapshots"),
    )
    return ohlc.selectExpr(
        "specs_id",
        "week_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "lag(close_price) OVER (PARTITION BY specs_id ORDER BY week_start) AS previous_close",
        "snapshots",
        "in_stock_snapshots",
    )


def get_catalog_at_month_starts(
    status: DataFrame, max_age_hours: int = 72
) -> DataFrame:
    """Return each SKU's latest snapshot as of every month start within the history.

    Only a SKU's last snapshot at or before each month start matters. It is forward-filled until
    a newer one supersedes it, which avoids a cross join of snapshots and month starts.
    """
    fields = ["status_id", *STATE_FIELDS, "as_of"]
    effective_month = (
        "add_months(trunc(to_date(as_of - INTERVAL 1 MICROSECOND), 'month'), 1)"
    )
    superseded_at = (
        "lead(first_month) OVER (PARTITION BY specs_id ORDER BY first_month)"
    )
    max_month = F.trunc(F.to_date(global_max(status, "as_of")), "month")
    return (
        status.groupBy("specs_id", F.expr(f"{effective_month} AS first_month"))
        .agg(last_fetched(f"struct({', '.join(fields)})").alias("snapshot"))
        .withColumn(
            "last_month",
            F.coalesce(F.expr(f"add_months({superseded_at}, -1)"), max_month),
        )
        .filter("first_month <= last_month")
        .selectExpr(
            "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month",
            "specs_id",
            "snapshot.*",
        )
        .selectExpr("cast(month AS timestamp_ntz) AS valid_at", "specs_id", *fields)
        .withColumn(
            "is_stale", F.expr(f"as_of < valid_at - INTERVAL {max_age_hours:d} HOURS")
        )
    )


def get_catalog_as_of(
    status: DataFrame, timestamp: dt.datetime, max_age_hours: int = 72
) -> DataFrame:
    """Return each SKU's latest snapshot as of `timestamp`."""
    valid_at = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
    return (
        status.filter(f"as_of <= {valid_at}")
        .groupBy("specs_id")
        .agg(
            last_fetched(f"struct(status_id, {', '.join(STATE_FIELDS)}, as_of)").alias(
                "snapshot"
            )
        )
        .selectExpr(f"{valid_at} AS valid_at", "specs_id", "snapshot.*")
        .withColumn(
            "is_stale", F.expr(f"as_of < valid_at - INTERVAL {max_age_hours:d} HOURS")
        )
    )
