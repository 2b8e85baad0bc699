"""Model queries over a data directory. Results include held-out ground truth where available."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import demand, list_price, recommendations, restock, week_ahead
from shelfwatch.models.pricing_styles import cluster_pricing_styles
from shelfwatch.sources.files import write_new_table, work_folder
from shelfwatch.sources.tables import read_store, read_table


def _backtest(
    spark: SparkSession,
    data_dir: str,
    model_spec: week_ahead.WeekAheadModel,
    model_path: str | None,
) -> DataFrame:
    observations = week_ahead.situations(read_store(spark, data_dir))
    model = model_spec.fit(observations)
    model.save(model_path or work_folder(spark, f"{model_spec.outcome}_model"))
    return model_spec.score(model, observations).filter("followed")


def sellout_risk(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a week-ahead sell-out model, and score the last week of history."""
    scored = _backtest(spark, data_dir, week_ahead.SELL_OUT, model_path)
    return scored.selectExpr("specs_id", "sold_out", "chance AS risk")


def price_drop_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a week-ahead price drop model, and score the last week of history."""
    scored = _backtest(spark, data_dir, week_ahead.PRICE_DROP, model_path)
    return scored.selectExpr(
        "specs_id", "current_price AS base_price", "dropped", "chance"
    )


def restock_wait_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days until restock as of the start of each stockout in the last six weeks."""
    return restock.forecast_restock_waits(read_store(spark, data_dir))


def list_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the list price of each newly watched product."""
    return list_price.estimate_list_prices(read_store(spark, data_dir))


def discount_demand_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each brand's sales rate changes with the discount."""
    return demand.fit_discount_demand_response(read_store(spark, data_dir))


def stock_state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each brand's well-stocked, low-stock and sold-out SKU counts for the next 14 days."""
    return demand.forecast_stock_states(read_store(spark, data_dir))


def pricing_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs by pricing and stock behaviour, and save the five centroids."""
    clusters = cluster_pricing_styles(read_table(spark, data_dir, "sku_status"))
    write_new_table(clusters.centres, work_folder(spark, "style_centres"))
    return clusters.skus


def watch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per watcher, flagging any that match the held-out target."""
    return recommendations.evaluate_recommendations(
        read_table(spark, data_dir, "watch_lists")
    )
