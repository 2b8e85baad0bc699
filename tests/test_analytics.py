"""Tests for analytics reports that have no single-statement SQL equivalent."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np

from shelfwatch.analytics import queries
from shelfwatch.analytics.alternatives import find_in_stock_alternatives
from shelfwatch.analytics.indexes import compute_assortment_adjusted_index
from shelfwatch.analytics.prices import get_catalog_as_of
from shelfwatch.analytics.sketches import PRICE_QUANTILES, find_hot_skus
from shelfwatch.plain_sql import plain_sql
from shelfwatch.sources.tables import read_table
from tests import by_hand
from tests.support import (
    ENRICHED_HISTORY_SQL,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    fetch_rows,
    rows_of,
    make_small_store,
    make_status_frame,
)


def test_cross_platform_price_gaps(spark, data_dir):
    offers = defaultdict(lambda: defaultdict(list))
    for *attributes, currency, platform, price, specs_id in fetch_rows(
        data_dir,
        f"""SELECT brand, name, color, size, currency, platform, current_price, specs_id
            FROM ({ENRICHED_HISTORY_SQL}) JOIN shop_platforms USING (platform_id)
            QUALIFY status_id = max(status_id) OVER (PARTITION BY specs_id)
                AND in_stock AND current_price > 0
                AND as_of >= (SELECT max(as_of) FROM sku_status) - INTERVAL 72 HOURS""",
    ):
        offers[*map(by_hand.fold, attributes), currency][platform].append(
            (price, specs_id, platform)
        )
    expected = []
    for variant, offers_by_platform in offers.items():
        (price, specs_id, platform), *other_offers = sorted(
            map(min, offers_by_platform.values())
        )
        if other_offers:
            expected.append(
                (
                    *variant,
                    len(offers_by_platform),
                    platform,
                    specs_id,
                    price,
                    other_offers[-1][0],
                )
            )
    assert_same_rows(queries.cross_platform_price_gaps(spark, data_dir), expected)


def test_catalog_as_of_single_timestamp(spark, data_dir):
    catalog_df = get_catalog_as_of(
        read_table(spark, data_dir, "sku_status"), dt.datetime(2025, 3, 1)
    )
    sql = f"FROM ({plain_sql()['catalog_as_of']}) WHERE valid_at = '2025-03-01'"
    assert_matches_sql(catalog_df, sql, data_dir)


def test_alternatives_skip_all_ids_of_the_same_sku(spark):
    prices = range(1000, 1100)
    other_colors = {1030: "Blue", 1060: "Blue", 1090: "Green", 1095: "Green"}
    store = make_small_store(
        spark,
        [
            {"specs_id": p, "current_price": p, "in_stock": p > 1000, "run_id": 1}
            for p in prices
        ],
        [
            {"specs_id": price, "color": other_colors.get(price, "Red")}
            for price in prices
        ],
    )
    actual = rows_of(find_in_stock_alternatives(store), "choice", "alternative_id")
    assert actual == [(1, 1030), (2, 1060), (3, 1090)]


def test_adjusted_index_matches_direct_least_squares_fit(spark, data_dir):
    closing_prices = fetch_rows(
        data_dir,
        """SELECT specs_id, date_trunc('week', as_of)::DATE,
                  ln(last(current_price ORDER BY as_of, status_id))
           FROM sku_status WHERE current_price > 0 GROUP BY ALL""",
    )
    sku, week, log_price = map(np.array, zip(*closing_prices))
    weeks = np.unique(week)
    design = np.hstack(
        [week[:, None] == weeks[1:], sku[:, None] == np.unique(sku)]
    ).astype(float)
    effects = [0, *np.linalg.solve(design.T @ design, design.T @ log_price)]
    expected = [
        (w, int((week == w).sum()), 100 * math.exp(e)) for w, e in zip(weeks, effects)
    ]
    assert_same_rows(queries.assortment_adjusted_index(spark, data_dir), expected)


def test_adjusted_index_is_null_for_weeks_disconnected_from_base_week(spark):
    closing_prices = [
        (1, 0, 100.0),
        (1, 2, 50.0),
        (2, 1, 7.0),
        (2, 3, 9.0),
        (3, 2, 10.0),
        (3, 4, 30.0),
    ]
    status_df = make_status_frame(
        spark,
        *(
            {"specs_id": s, "as_of": timestamp_at(weeks=w), "current_price": p}
            for s, w, p in closing_prices
        ),
    )
    expected = zip(
        (timestamp_at(weeks=w).date() for w in range(5)),
        [100.0, None, 50.0, None, 150.0],
    )
    assert_same_rows(
        compute_assortment_adjusted_index(status_df).drop("skus"), expected
    )


def test_approx_distinct_sku_counts_are_within_five_percent(spark, data_dir):
    daily_skus = defaultdict(list)
    for platform, day, specs_id in fetch_rows(
        data_dir,
        """SELECT platform, as_of::DATE, specs_id FROM sku_status
           JOIN sku_specs USING (specs_id) JOIN shop_platforms USING (platform_id)""",
    ):
        daily_skus[platform, day].append(specs_id)
    estimates = rows_of(queries.approx_skus_seen(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in daily_skus.items()
    )
    for platform, day, _, *window_estimates in estimates:
        for days, estimate in zip((1, 7, 28), window_estimates, strict=True):
            window_dates = (day - dt.timedelta(offset) for offset in range(days))
            exact = len(
                {
                    specs_id
                    for date in window_dates
                    for specs_id in daily_skus[platform, date]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_price_quantiles_have_expected_ranks(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        f"""SELECT brand, currency, list(current_price ORDER BY current_price)
            FROM ({ENRICHED_HISTORY_SQL}) WHERE current_price > 0 GROUP BY ALL""",
    )
    quantile_rows = rows_of(queries.approx_price_quantiles(spark, data_dir))
    for row, (*key, prices) in zip(quantile_rows, sorted(groups), strict=True):
        assert row[:5] == (*key, len(prices), prices[0], prices[-1])
        for price, quantile in zip(row[5:], PRICE_QUANTILES.values(), strict=True):
            assert (
                bisect_left(prices, price)
                < quantile * len(prices)
                <= bisect_right(prices, price)
            )


def test_hot_skus_include_all_above_threshold_and_none_below_half_threshold(
    spark, data_dir
):
    hot_skus = {
        row[:2]: row[2:] for row in rows_of(queries.approx_hot_skus(spark, data_dir))
    }
    for week, specs_id, exact, total in fetch_rows(
        data_dir,
        """SELECT week, specs_id, count(*), sum(count(*)) OVER (PARTITION BY week)
           FROM (SELECT *, date_trunc('week', as_of)::DATE AS week FROM sku_status)
           GROUP BY week, specs_id""",
    ):
        if (week, specs_id) in hot_skus:
            week_snapshots, estimate = hot_skus.pop((week, specs_id))
            assert week_snapshots == total
            assert abs(estimate - exact) <= 0.005 * total <= exact
        else:
            assert exact < 0.01 * total
    assert not hot_skus


def test_finds_hot_skus_when_cardinality_exceeds_sketch_capacity(spark):
    status_df = spark.range(200_000, numPartitions=4).selectExpr(
        """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2
           WHEN id % 300 = 5 THEN -3 ELSE id END AS specs_id""",
        "TIMESTAMP_NTZ '2025-01-12 23:59:59' AS as_of",
    )
    hot_skus = {row.specs_id: row for row in find_hot_skus(status_df).collect()}
    assert hot_skus.keys() == {-1, -2}
    for specs_id, exact in [(-1, 66_667), (-2, 2001)]:
        assert hot_skus[specs_id][:3] == (timestamp_at(0).date(), specs_id, 200_000)
        assert abs(hot_skus[specs_id].estimated_snapshots - exact) <= 0.005 * 200_000
