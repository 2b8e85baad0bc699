"""Time-to-restock prediction for SKUs that have just sold out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analytics.stock import compute_restock_waits
from shelfwatch.functions.text import fold
from shelfwatch.functions.times import DAY_SECONDS, hours, seconds_between
from shelfwatch.models.linear import fit_regressor, tokens
from shelfwatch.operators.frames import global_max
from shelfwatch.operators.skew import join_dimension
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import sku_items


def forecast_restock_waits(store: StoreTables, hold_out_days: int = 42) -> DataFrame:
    """Return predicted and actual durations of stockouts that began in the last `hold_out_days`.

    The model is trained on stockouts that ended by the cutoff. Durations are log-transformed so
    that it predicts a typical wait rather than a mean inflated by a few very long ones.
    """
    cutoff = global_max(store.status, "as_of") - hours(24 * hold_out_days)
    waits = compute_restock_waits(store.status).select(
        F.expr("first_status_id AS status_id"),
        "specs_id",
        (seconds_between("started_at", "restocked_at") / DAY_SECONDS).alias(
            "actual_days"
        ),
        (F.col("restocked_at") <= cutoff).alias("is_past"),
        (F.col("started_at") > cutoff).alias("is_held_out"),
    )
    features = tokens(brand="brand", shop="platform_id", size="size")
    attributes = sku_items(store).withColumn("brand", fold("brand"))
    examples = materialize(
        join_dimension(
            waits.filter("is_past OR is_held_out"),
            attributes,
            ["specs_id"],
            "left",
            spread_by=["status_id"],
            sample_from=store.status,
        ).select(*waits.columns, features.alias("tokens"))
    )
    model = fit_regressor(
        examples.filter("is_past").withColumn("label", F.log1p("actual_days"))
    )
    return model.transform(examples.filter("is_held_out")).selectExpr(
        "status_id",
        "specs_id",
        "actual_days",
        "greatest(expm1(prediction), 0) AS predicted_days",
    )
