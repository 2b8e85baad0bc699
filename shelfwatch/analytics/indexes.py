"""Weekly price indexes that control for changes in the mix of watched SKUs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import week_start
from shelfwatch.operators.frames import exprs, local_frame
from shelfwatch.sources.files import scratch
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import last_fetched, with_platform


def _weekly_log_prices(status: DataFrame) -> DataFrame:
    return (
        status.filter("current_price > 0")
        .groupBy("specs_id", week_start("as_of").alias("week_start"))
        .agg(F.ln(last_fetched("current_price")).alias("log_price"))
    )


def compute_chained_index(store: StoreTables) -> DataFrame:
    """Compute a chained price index per platform from SKUs priced in two consecutive weeks."""
    week_window = "OVER (PARTITION BY specs_id ORDER BY week_start)"
    log_price_change = f"""CASE WHEN lag(week_start) {week_window} = week_start - 7
        THEN log_price - lag(log_price) {week_window} END"""
    return (
        _weekly_log_prices(store.status)
        .withColumn("log_step", F.expr(log_price_change))
        .join(with_platform(store.specs, store), "specs_id")
        .groupBy("platform", "week_start")
        .agg(
            *exprs("count(*) AS skus", "count(log_step) AS matched_skus"),
            F.expr("coalesce(avg(log_step), 0) AS log_link"),
        )
        .selectExpr(
            "platform",
            "week_start",
            "skus",
            "matched_skus",
            "exp(log_link) AS link",
            """100 * exp(sum(log_link) OVER (PARTITION BY platform ORDER BY week_start))
               AS price_index""",
        )
    )


def compute_assortment_adjusted_index(status: DataFrame) -> DataFrame:
    """Compute a weekly index from a least-squares fit of log price = SKU effect + week effect.

    Demeaning each SKU's log prices removes the SKU fixed effects exactly, leaving one equation per
    week. Executors aggregate the coefficients, and only that small system is solved on the driver.
    """
    spark = status.sparkSession
    with scratch(spark) as checkpoint:
        prices = checkpoint(_weekly_log_prices(status))
        week_counts = sorted(prices.groupBy("week_start").count().collect())
        week_numbers = local_frame(
            spark,
            enumerate(week for week, _ in week_counts),
            "week_no int, week_start date",
        )
        equations = _build_normal_equations(
            prices.join(F.broadcast(week_numbers), "week_start"), len(week_counts)
        )
    effects = _solve_week_effects(equations[:, :-1], equations[:, -1])
    rows = (
        (week, sku_count, None if np.isnan(effect) else 100 * np.exp(effect))
        for (week, sku_count), effect in zip(week_counts, effects)
    )
    return local_frame(spark, rows, "week_start date, skus bigint, price_index double")


def _build_normal_equations(prices: DataFrame, num_weeks: int) -> np.ndarray:
    """Build the normal equations, one row per week, with the right-hand side as the last column."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_weeks, num_weeks + 1))
        for batch in batches:
            sku_idx = np.repeat(np.arange(len(batch)), batch["history"].value_lengths())
            week_idx, log_price = (
                field.to_numpy() for field in batch["history"].flatten().flatten()
            )
            present = np.zeros((len(batch), num_weeks))
            present[sku_idx, week_idx] = 1
            weeks_per_sku = present.sum(axis=1)
            demeaned = (
                log_price - (np.bincount(sku_idx, log_price) / weeks_per_sku)[sku_idx]
            )
            total[:, :-1] += (
                np.diag(present.sum(axis=0)) - (present.T / weeks_per_sku) @ present
            )
            total[:, -1] += np.bincount(week_idx, demeaned, num_weeks)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        prices.groupBy("specs_id")
        .agg(F.expr("collect_list(struct(week_no, log_price)) AS history"))
        .mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(cells.collect())]).reshape(
        num_weeks, num_weeks + 1
    )


def _solve_week_effects(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return effects relative to the first week; NaN for weeks not linked to it by shared SKUs."""
    is_base_week = np.arange(len(matrix)) == 0
    is_connected = is_base_week
    for _ in matrix:
        is_connected = is_connected | (matrix[is_connected] != 0).any(axis=0)
    solve_mask = is_connected & ~is_base_week
    effects = np.where(is_base_week, 0.0, np.nan)
    effects[solve_mask] = np.linalg.solve(
        matrix[np.ix_(solve_mask, solve_mask)], rhs[solve_mask]
    )
    return effects
