"""Week-ahead prediction of SKU sell-outs and price drops.

The forecast origins are a cutoff and every whole week before it. Each origin yields one
*observation* per SKU: its point-in-time features and its outcomes over the next seven days. Models
train on earlier origins, whose label windows end by the cutoff, and score the one at the cutoff.
"""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.snapshots import discount
from shelfwatch.functions.text import fold
from shelfwatch.functions.times import hours
from shelfwatch.models.linear import fit_classifier, positive_probability, tokens
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.skew import fits_one_task, hint_shuffle_unless_tiny
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import timeline_by_fetch_time, last_fetched, sku_items

# A SKU has an observation only if it was fetched within this many days before the forecast origin.
FRESH_DAYS = 3


def situations(store: StoreTables, hold_out_hours: int = 168) -> DataFrame:
    """Build features and labels per SKU and forecast origin; `weeks_back` is 0 at the cutoff.

    The cutoff is `hold_out_hours` before the end of the history. Pass 0 to forecast the
    upcoming week; `followed` is then false for the observations at the cutoff.
    """
    cutoff = global_max(store.status, "as_of") - hours(hold_out_hours)
    # Snapshots after the cutoff go to day -1, which is used only for labels to avoid leakage.
    days_back = F.expr(
        "if(as_of > cutoff, -1, extract(DAY FROM cutoff - as_of)) AS days_back"
    )
    timeline = timeline_by_fetch_time(store.status)
    snapshots = store.status.withColumns({"cutoff": cutoff, "discount": discount()})
    state_columns = "current_price, discount, inventory, in_stock"
    daily_partials = (
        timeline.by_slice(snapshots.select("*", days_back), "days_back")
        .agg(
            last_fetched(f"struct(as_of, status_id, {state_columns})").alias("close"),
            F.expr("bool_or(NOT in_stock) AS ran_out"),
            F.expr("min(current_price) FILTER (WHERE current_price > 0) AS low"),
        )
        .select("specs_id", "days_back", "ran_out", "low", "close.*")
    )
    daily_stats = (
        timeline.dealt(daily_partials, "specs_id")
        .groupBy("specs_id", "days_back")
        .agg(
            last_fetched(f"struct({state_columns})").alias("close"),
            *exprs("bool_or(ran_out) AS ran_out", "min(low) AS low"),
        )
        .select("*", "close.*")
    )
    sku_window = "PARTITION BY specs_id ORDER BY days_back DESC"
    trailing_window = f"OVER ({sku_window} RANGE BETWEEN 27 PRECEDING AND CURRENT ROW)"
    daily_features = daily_stats.selectExpr(
        "*",
        f"current_price - lag(current_price) OVER ({sku_window}) AS price_step",
        f"greatest(bigint(lag(inventory) OVER ({sku_window})) - inventory, 0) AS sold",
    ).selectExpr(
        "specs_id",
        "days_back",
        "ran_out",
        "low",
        f"""struct(
            days_back % 7 AS age, current_price, discount, inventory, in_stock,
            min(if(price_step != 0, days_back, NULL)) OVER ({sku_window}) - days_back AS steady_days,
            max(days_back) OVER ({sku_window}) - days_back AS known_days,
            count_if(price_step < 0) {trailing_window} AS recent_cuts,
            count_if(ran_out) {trailing_window} AS recent_days_out,
            sum(sold) {trailing_window} AS recently_sold,
            try_divide(current_price, avg(current_price) {trailing_window}) AS price_level) AS known""",
    )
    label_window = """OVER (PARTITION BY specs_id ORDER BY weeks_back DESC
        RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"""
    observations = (
        daily_features.groupBy("specs_id", F.expr("floor(days_back / 7) AS weeks_back"))
        .agg(
            *exprs(
                "min_by(known, days_back) known",
                "bool_or(ran_out) ran_out",
                "min(low) low",
            )
        )
        .selectExpr(
            "specs_id",
            "weeks_back",
            "known.*",
            f"count(*) {label_window} > 0 AS followed",
            f"bool_or(ran_out) {label_window} AS sold_out",
            f"(min(low) {label_window} < known.current_price) IS TRUE AS dropped",
        )
        .filter(f"weeks_back >= 0 AND age < {FRESH_DAYS}")
    )
    # Broadcast only a tiny catalogue, as each task holds all of it alongside its history partition.
    can_broadcast = fits_one_task(store.specs) and fits_one_task(store.items)
    attributes = sku_items(store, may_broadcast=can_broadcast).select(
        "specs_id", "platform_id", "size", fold("brand").alias("brand")
    )
    return materialize(
        observations.join(hint_shuffle_unless_tiny(attributes), "specs_id", "left")
    )


class WeekAheadModel(NamedTuple):
    """Model specification: label column (`outcome`), eligibility filter and feature expressions."""

    outcome: str
    applies_to: str
    features: dict[str, str]

    def fit(self, observations: DataFrame) -> PipelineModel:
        """Fit a classifier on the observations before the cutoff."""
        examples = self._tokenized(observations).filter("weeks_back > 0 AND followed")
        return fit_classifier(examples.withColumnRenamed(self.outcome, "label"))

    def score(self, model: PipelineModel, observations: DataFrame) -> DataFrame:
        """Score the observations at the cutoff, adding the outcome probability as `chance`."""
        scoring_df = self._tokenized(observations).filter("weeks_back = 0")
        probability = positive_probability().alias("chance")
        return model.transform(scoring_df).select(*observations.columns, probability)

    def _tokenized(self, observations: DataFrame) -> DataFrame:
        return observations.filter(self.applies_to).withColumn(
            "tokens", tokens(**self.features)
        )


SELL_OUT = WeekAheadModel(
    outcome="sold_out",
    applies_to="in_stock",
    features={
        "count": "if(inventory > 12, 12, inventory)",
        "shown": "struct(platform_id, inventory IS NULL)",
        "discount": "round(discount, 1)",
        "days_out": "ceil(log2(recent_days_out))",
        "sold": "ceil(log2(recently_sold))",
        "size": "size",
        "brand": "brand",
    },
)
PRICE_DROP = WeekAheadModel(
    outcome="dropped",
    applies_to="current_price > 0",
    features={
        "discount": "round(discount, 1)",
        "steady": "struct(if(steady_days > 30, 10, steady_days div 3), discount IS NULL)",
        "cuts": "least(recent_cuts, 5)",
        "level": "round(least(price_level, 2), 1)",
        "known": "least(known_days div 7, 5)",
        "in_stock": "in_stock",
        "brand": "brand",
        "brand_on_sale": "struct(brand, discount IS NULL)",
    },
)
