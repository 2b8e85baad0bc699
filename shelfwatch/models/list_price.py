"""List price prediction for new products from their name, brand and shop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import fold, trigrams
from shelfwatch.functions.times import hours
from shelfwatch.models.linear import fit_regressor, tokens
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.quantiles import compute_weighted_quantiles
from shelfwatch.operators.skew import join_dimension
from shelfwatch.schemas import ITEM_KEY
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import deduplicate_items


def estimate_list_prices(store: StoreTables, recent_days: int = 14) -> DataFrame:
    """Return actual and predicted list prices for items first seen in the last `recent_days`.

    The model is trained on older items. Names are tokenized into trigrams because Japanese has
    no spaces between words. Predictions are clipped to the range of the training prices.
    """
    items = _build_priced_items(store, recent_days)
    train_df = items.filter("NOT is_recent").withColumn("label", F.ln("list_price"))
    min_label, max_label = (
        train_df.agg(agg_fn("label")).scalar() for agg_fn in (F.min, F.max)
    )
    predicted_price = F.exp(
        F.least(F.greatest("prediction", min_label), max_label)
    ).alias("predicted_price")
    scored = fit_regressor(train_df).transform(items.filter("is_recent"))
    return scored.select(*ITEM_KEY, "list_price", predicted_price)


def _build_priced_items(store: StoreTables, recent_days: int) -> DataFrame:
    sku_prices = (
        store.status.filter("original_price > 0")
        .groupBy("specs_id", "original_price")
        .agg(*exprs("count(*) AS snapshots", "min(as_of) AS first_seen"))
    )
    prices = materialize(
        join_dimension(
            sku_prices,
            store.specs.select("specs_id", *ITEM_KEY),
            ["specs_id"],
            spread_by=["original_price"],
            sample_from=store.status,
        )
    )
    cutoff = global_max(store.status, "as_of") - hours(24 * recent_days)
    first_seen = prices.groupBy(*ITEM_KEY).agg(F.expr("min(first_seen) AS first_seen"))
    features = F.concat(tokens(brand="brand", shop="platform_id"), trigrams("name"))
    return materialize(
        compute_weighted_quantiles(prices, ITEM_KEY, "original_price", "snapshots")
        .join(first_seen, ITEM_KEY)
        .join(deduplicate_items(store.items), ITEM_KEY)
        .withColumns({"brand": fold("brand"), "name": fold("name")})
        .select(
            *ITEM_KEY,
            F.expr("median AS list_price"),
            (F.col("first_seen") > cutoff).alias("is_recent"),
            features.alias("tokens"),
        )
    )
