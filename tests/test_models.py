"""Test that models score the expected rows and beat baselines on held-out data without leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfwatch.models import queries, week_ahead
from shelfwatch.models.demand import STOCK_STATES
from shelfwatch.models.linear import fit_regressor
from shelfwatch.models.pricing_styles import FEATURES, cluster_pricing_styles
from shelfwatch.sources.tables import read_store
from tests.support import (
    ENRICHED_HISTORY_SQL,
    area_under_roc,
    assert_same_rows,
    fetch_rows,
    records,
    rows_of,
    make_status_frame,
)

LAST_WEEK_SQL = """
    WITH cutoff AS (SELECT max(as_of) - INTERVAL 168 HOURS FROM sku_status),
    base AS (
        FROM sku_status WHERE as_of <= (FROM cutoff) AND as_of > (FROM cutoff) - INTERVAL 72 HOURS
        QUALIFY row_number() OVER (PARTITION BY specs_id ORDER BY as_of DESC, status_id DESC) = 1)
    FROM base JOIN (FROM sku_status WHERE as_of > (FROM cutoff)) later USING (specs_id)"""
RESTOCK_WAITS_SQL = """
    SELECT status_id, specs_id, as_of, min(as_of) FILTER (in_stock) OVER backwards AS back_at,
           (epoch_us(back_at) - epoch_us(as_of)) / 864e8 AS waited,
           max(as_of) OVER () - INTERVAL 42 DAYS AS cutoff
    FROM sku_status
    WINDOW backwards AS (PARTITION BY specs_id ORDER BY as_of DESC, status_id DESC)
    QUALIFY NOT in_stock AND lead(in_stock) OVER backwards"""
LIST_PRICES_SQL = f"""
    SELECT platform_id, item_id, median(original_price) AS price,
           min(as_of) > (SELECT max(as_of) FROM sku_status) - INTERVAL 14 DAYS AS recent
    FROM ({ENRICHED_HISTORY_SQL}) WHERE original_price > 0 GROUP BY platform_id, item_id"""


@pytest.fixture
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


def fetch_sellout_labels(data_dir):
    select_sql = (
        "SELECT specs_id, bool_or(NOT later.in_stock) WHERE base.in_stock GROUP BY ALL"
    )
    return fetch_rows(data_dir, f"{LAST_WEEK_SQL} {select_sql}")


def fetch_price_drop_labels(data_dir):
    return fetch_rows(
        data_dir,
        f"""{LAST_WEEK_SQL} SELECT specs_id, base.current_price,
                bool_or(later.current_price > 0 AND later.current_price < base.current_price)
            WHERE base.current_price > 0 GROUP BY ALL""",
    )


def test_labels_at_cutoff_match_reference_sql(spark, data_dir):
    features_df = week_ahead.situations(read_store(spark, data_dir)).where(
        "weeks_back = 0 AND followed"
    )
    assert_same_rows(
        features_df.where("in_stock").select("specs_id", "sold_out"),
        fetch_sellout_labels(data_dir),
    )
    priced_df = features_df.where("current_price > 0").select(
        "specs_id", "current_price", "dropped"
    )
    assert_same_rows(priced_df, fetch_price_drop_labels(data_dir))


def test_sellout_risk_meets_auc_threshold(spark, large_dir):
    scored_df = queries.sellout_risk(spark, large_dir)
    assert_same_rows(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"),
        fetch_sellout_labels(large_dir),
    )
    scored_pdf = scored_df.toPandas()
    assert area_under_roc(scored_pdf.sold_out, scored_pdf.risk) >= 0.75


def test_price_drop_forecast_meets_auc_threshold(spark, large_dir):
    scored_df = queries.price_drop_forecast(spark, large_dir)
    assert_same_rows(
        scored_df.where("chance BETWEEN 0 AND 1").drop("chance"),
        fetch_price_drop_labels(large_dir),
    )
    scored_pdf = scored_df.toPandas()
    assert area_under_roc(scored_pdf.dropped, scored_pdf.chance) >= 0.6


def test_post_cutoff_data_does_not_leak_into_features(spark, awkward_dir):
    store = read_store(spark, awkward_dir)
    ((cutoff,),) = fetch_rows(
        awkward_dir, "SELECT max(as_of) - INTERVAL 168 HOURS FROM sku_status"
    )
    is_after_cutoff = F.expr(f"as_of > TIMESTAMP_NTZ '{cutoff}'")
    overrides = {
        "current_price": 1.0,
        "original_price": 2.0,
        "inventory": 77,
        "in_stock": False,
    }
    perturbed_df = store.status.withColumns(
        {
            name: F.when(is_after_cutoff, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    masked_labels = {
        name: F.expr(f"weeks_back > 0 AND {name}") for name in ("sold_out", "dropped")
    }
    assert_same_rows(
        week_ahead.situations(store).withColumns(masked_labels),
        week_ahead.situations(store._replace(status=perturbed_df))
        .withColumns(masked_labels)
        .collect(),
    )


def test_saved_model_scores_upcoming_week(spark, awkward_dir, tmp_path):
    queries.sellout_risk(spark, awkward_dir, f"{tmp_path}/model")
    features_df = week_ahead.situations(
        read_store(spark, awkward_dir), hold_out_hours=0
    )
    scored_rows = week_ahead.SELL_OUT.score(
        PipelineModel.load(f"{tmp_path}/model"), features_df
    ).collect()
    assert scored_rows and all(
        0 <= row.chance <= 1 and not row.followed for row in scored_rows
    )


def test_restock_forecast_beats_median_baseline(spark, large_dir):
    forecast_df = queries.restock_wait_forecast(spark, large_dir)
    held_out_sql = f"SELECT status_id, specs_id, waited FROM ({RESTOCK_WAITS_SQL}) WHERE as_of > cutoff"
    valid_df = forecast_df.where("predicted_days BETWEEN 0 AND 365").drop(
        "predicted_days"
    )
    assert_same_rows(valid_df, fetch_rows(large_dir, held_out_sql))
    ((median,),) = fetch_rows(
        large_dir,
        f"SELECT median(waited) FROM ({RESTOCK_WAITS_SQL}) WHERE back_at <= cutoff",
    )
    error_exprs = (
        f"avg(abs(actual_days - {prediction}))"
        for prediction in ("predicted_days", median)
    )
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error < baseline_error


def test_list_price_model_beats_median_baseline(spark, large_dir):
    predictions_df = queries.list_price_model(spark, large_dir)
    recent_items = fetch_rows(
        large_dir, f"SELECT * EXCLUDE (recent) FROM ({LIST_PRICES_SQL}) WHERE recent"
    )
    assert_same_rows(
        predictions_df.where("predicted_price > 0").drop("predicted_price"),
        recent_items,
    )
    ((median,),) = fetch_rows(
        large_dir, f"SELECT median(price) FROM ({LIST_PRICES_SQL}) WHERE NOT recent"
    )
    error_exprs = (
        f"avg(abs(ln(list_price / {prediction})))"
        for prediction in ("predicted_price", median)
    )
    model_error, baseline_error = predictions_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.8 * baseline_error


def test_stock_state_forecast_matches_reference_markov_chain(spark, data_dir):
    ((latest_date,),) = fetch_rows(data_dir, "SELECT max(as_of)::DATE FROM sku_status")
    daily_rows = fetch_rows(
        data_dir,
        f"""SELECT brand, specs_id, as_of::DATE - DATE '{latest_date}',
                last(if(in_stock, if(inventory <= 5, 1, 0), 2) ORDER BY as_of, status_id)
            FROM ({ENRICHED_HISTORY_SQL}) GROUP BY ALL""",
    )
    states = {(specs_id, day): state for _, specs_id, day, state in daily_rows}
    transitions = defaultdict(lambda: np.zeros((3, 3)))
    initial_counts = defaultdict(lambda: np.zeros(3))
    for brand, specs_id, day, state in daily_rows:
        if day == 0:
            initial_counts[brand][state] += 1
        if (specs_id, day + 1) in states:
            transitions[brand][state, states[specs_id, day + 1]] += 1
    expected = []
    for brand, state_vector in initial_counts.items():
        counts = transitions[brand] + np.diag(transitions[brand].sum(axis=1) == 0)
        for horizon in range(15):
            forecast = state_vector @ np.linalg.matrix_power(
                counts / counts.sum(axis=1, keepdims=True), horizon
            )
            expected += [
                (brand, horizon, name, float(n))
                for name, n in zip(STOCK_STATES, forecast)
            ]
    assert_same_rows(queries.stock_state_outlook(spark, data_dir), expected)


def test_pricing_style_features_match_reference_sql(spark, data_dir):
    expected = fetch_rows(
        data_dir,
        """SELECT specs_id, avg((discount > 0)::INT), avg(discount), avg(moved::INT),
                  avg((NOT in_stock)::INT)
           FROM (SELECT *, if(current_price > 0 AND current_price < original_price,
                              1 - current_price / original_price, 0) AS discount,
                        current_price <> lag(current_price) OVER (
                            PARTITION BY specs_id ORDER BY as_of, status_id) AS moved
                 FROM sku_status)
           GROUP BY ALL HAVING count(*) >= 10""",
    )
    assert_same_rows(
        queries.pricing_style_clusters(spark, data_dir).drop("cluster_no"), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_five_pricing_clusters_explain_most_variance(spark, sample_data, scale):
    skus_pdf = queries.pricing_style_clusters(
        spark, str(sample_data / scale)
    ).toPandas()
    assert set(skus_pdf.cluster_no) == set(range(5))
    within_sq_deviations = (
        skus_pdf[FEATURES] - skus_pdf.groupby("cluster_no")[FEATURES].transform("mean")
    ) ** 2
    total_sq_deviations = (skus_pdf[FEATURES] - skus_pdf[FEATURES].mean()) ** 2
    assert (
        within_sq_deviations.to_numpy().sum()
        <= 0.35 * total_sq_deviations.to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 5])
def test_few_distinct_feature_vectors_form_separate_clusters(spark, kinds):
    stockout_days = [0] * 60 + list(range(kinds))
    rows = [
        {"specs_id": s, "in_stock": d >= n}
        for s, n in enumerate(stockout_days)
        for d in range(10)
    ]
    status_df = make_status_frame(spark, *rows)
    cluster_sizes = rows_of(
        cluster_pricing_styles(status_df).centres, "cluster_no", "skus"
    )
    assert [cluster_no for cluster_no, _ in cluster_sizes] == list(range(kinds))
    assert sorted(size for _, size in cluster_sizes) == [1] * (kinds - 1) + [61]


def check_recommendations(spark, data_dir):
    """Validate each watcher's recommendations and return model and popularity baseline hits."""
    targets_by_watcher = defaultdict(dict)
    for row in sorted(records(data_dir, "watch_lists"), key=lambda row: row.list_id):
        for target in filter(None, row.run_args or []):
            targets_by_watcher[row.watcher_id].setdefault((row.platform, target))
    held_out = {
        watcher: watched.popitem()[0]
        for watcher, watched in targets_by_watcher.items()
        if len(watched) >= 5
    }
    watcher_counts = Counter(
        target for targets in targets_by_watcher.values() for target in targets
    )
    popularity_ranking = sorted(
        watcher_counts, key=lambda target: (-watcher_counts[target], target)
    )
    recommendations = defaultdict(list)
    recommendations_df = queries.watch_recommendations(spark, data_dir)
    for watcher, rank, *target, is_held_out in rows_of(recommendations_df):
        recommendations[watcher].append(tuple(target))
        assert (rank, is_held_out) == (
            len(recommendations[watcher]),
            tuple(target) == held_out.get(watcher),
        )
    assert recommendations.keys() <= targets_by_watcher.keys()
    model_hits = baseline_hits = 0
    for watcher, targets in targets_by_watcher.items():
        eligible = [target for target in popularity_ranking if target not in targets]
        valid_targets = set(recommendations[watcher]) & set(eligible)
        assert len(recommendations[watcher]) == len(valid_targets) == len(eligible[:10])
        model_hits += held_out.get(watcher) in recommendations[watcher]
        baseline_hits += held_out.get(watcher) in eligible[:10]
    return model_hits, baseline_hits


def test_recommends_up_to_ten_unwatched_targets_per_watcher(spark, data_dir):
    check_recommendations(spark, data_dir)


def test_recommendations_match_or_beat_popularity_baseline(spark, sample_data):
    model_hits, baseline_hits = check_recommendations(
        spark, str(sample_data / "sf0.01")
    )
    assert model_hits >= baseline_hits


def test_regressor_learns_rare_token_in_large_vocabulary(spark):
    common_tokens_expr = "transform(sequence(1, 300), n -> concat(id div 2, '-', n))"
    train_df = spark.range(2001).selectExpr(
        f"if(id = 2000, array('rare'), {common_tokens_expr}) AS tokens",
        "if(id = 2000, 100, 0) AS label",
    )
    model = fit_regressor(train_df, max_width=1 << 19)
    assert model.transform(train_df.where("label > 0")).first().prediction > 20
