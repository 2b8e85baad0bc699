"""Dry-run queries that preview a load without writing to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.skew import broadcast_if_small, join_dimension
from shelfwatch.schemas import ITEM_ATTRIBUTES, ITEM_KEY, SKU_KEY
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import deduplicate_specs, get_max_id, with_platform


def observation_ids(observations: DataFrame, store: StoreTables) -> DataFrame:
    """Look up the stored platform and SKU ids for each distinct observation, null if unmatched."""
    deduplicated = observations.select("obs_id", "run_id", *SKU_KEY).distinct()
    sku_ids = with_platform(deduplicate_specs(store.specs), store).drop("platform_id")
    return (
        join_dimension(
            deduplicated,
            sku_ids,
            SKU_KEY,
            "left",
            spread_by=["obs_id"],
            sample_from=observations,
        )
        .join(broadcast_if_small(store.platforms), "platform", "left")
        .select(*deduplicated.columns, "platform_id", "specs_id")
    )


def new_platforms(observations: DataFrame, store: StoreTables) -> DataFrame:
    """Return the platforms that a load would add, with their ids and item counts."""
    unmatched_platforms = (
        observations.join(broadcast_if_small(store.platforms), "platform", "anti")
        .groupBy("platform")
        .agg(
            *exprs(
                "min(struct(run_id, obs_id)) AS first",
                "count(DISTINCT item_id) AS items",
            )
        )
    )
    max_id = get_max_id(store.platforms, "platform_id")
    return number_rows(
        unmatched_platforms, ["first"], "platform_id", max_id
    ).rows.selectExpr(
        "platform_id", "platform", "first.run_id AS first_run_id", "items AS item_count"
    )


def new_items(observations: DataFrame, store: StoreTables) -> DataFrame:
    """Return the items that a load would add, with the attributes of their first observation."""
    natural_key = ["platform", "item_id"]
    first_observation_expr = (
        f"min(struct(run_id, obs_id, {', '.join(ITEM_ATTRIBUTES)})) AS first"
    )
    observed_items = (
        observations.groupBy(*SKU_KEY)
        .agg(F.expr(first_observation_expr))
        .groupBy(*natural_key)
        .agg(*exprs("min(first) AS first", "count(*) AS skus"))
    )
    existing_items = with_platform(store.items.select(*ITEM_KEY).distinct(), store)
    return (
        observed_items.join(existing_items, natural_key, "anti")
        .join(broadcast_if_small(store.platforms), "platform", "left")
        .selectExpr(
            *natural_key,
            "platform_id IS NULL AS new_platform",
            *(f"first.{name}" for name in ITEM_ATTRIBUTES),
            "first.run_id AS first_run_id",
            "first.obs_id AS first_obs_id",
            "skus",
        )
    )


def new_specs(observations: DataFrame, store: StoreTables) -> DataFrame:
    """Return the SKUs that a load would add, with ids, classified as a new item, color or size."""
    existing_skus = with_platform(store.specs, store)
    unmatched_skus = (
        observations.groupBy(*SKU_KEY)
        .agg(F.expr("min(struct(run_id, obs_id, as_of)) AS first"))
        .join(existing_skus.select(*SKU_KEY).distinct(), SKU_KEY, "anti")
    )
    new_skus, _ = number_rows(
        unmatched_skus, ["first"], "specs_id", get_max_id(store.specs, "specs_id")
    )
    flagged = new_skus
    for flag, join_key in (("known_item", SKU_KEY[:2]), ("known_color", SKU_KEY[:3])):
        existing_keys = existing_skus.selectExpr(
            *join_key, f"true AS {flag}"
        ).distinct()
        flagged = join_dimension(
            flagged,
            existing_keys,
            join_key,
            "left",
            spread_by=["specs_id"],
            sample_from=new_skus,
        )
    return flagged.selectExpr(
        "specs_id",
        *SKU_KEY,
        "first.obs_id AS first_obs_id",
        "first.as_of AS first_seen",
        """CASE WHEN known_color THEN 'new_size' WHEN known_item THEN 'new_color'
           ELSE 'new_item' END AS kind""",
    )
