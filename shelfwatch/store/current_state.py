"""A table of the latest price and stock per SKU, updated incrementally with each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import nan_to_null
from shelfwatch.operators.frames import exprs
from shelfwatch.schemas import SKU_KEY, STATE_FIELDS
from shelfwatch.sources.files import Materializer
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.derived import DerivedTable
from shelfwatch.store.views import latest_by_sku_key

CURRENT_STATE = """platform string, item_id string, color string, size string,
    original_price double, current_price double, inventory int, in_stock boolean,
    as_of timestamp_ntz, run_id bigint, snapshots bigint, outcome string"""


class CurrentState(DerivedTable):
    """The latest row per SKU key by arrival order, not `as_of`. Nulls overwrite existing values.

    `outcome` indicates whether a SKU appears only in the store (`kept`), only in observations
    (`inserted`) or in both (`updated`).
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CURRENT_STATE, SKU_KEY)

    def _seed_rows(self, store: StoreTables) -> DataFrame:
        return latest_by_sku_key(store).withColumn("outcome", F.lit("kept"))

    def _changed_rows(
        self, observations: DataFrame, materialize: Materializer
    ) -> DataFrame:
        value_cols = [*STATE_FIELDS, "as_of", "run_id"]
        updates = (
            observations.select("obs_id", *SKU_KEY, *value_cols)
            .distinct()
            .withColumn("original_price", nan_to_null("original_price"))
            .groupBy(*SKU_KEY)
            .agg(
                *exprs(
                    *(f"max_by({c}, obs_id) AS {c}" for c in value_cols),
                    "count(*) AS observed",
                )
            )
        )
        existing = self.read().select(*SKU_KEY, "snapshots", "outcome")
        return updates.join(existing, SKU_KEY, "left").selectExpr(
            *SKU_KEY,
            *value_cols,
            "coalesce(snapshots, 0) + observed AS snapshots",
            "if(outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        )
