"""Store views and query helpers shared across jobs.

Reports aggregate the history per SKU before joining the catalog, so that frequently polled
SKUs do not skew the join.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.skew import (
    broadcast_if_small,
    to_single_partition,
    is_broadcastable,
    join_dimension,
    split_large_keys,
)
from shelfwatch.operators.timeline import Timeline
from shelfwatch.schemas import (
    ITEM_ATTRIBUTES,
    ITEM_KEY,
    SKU_KEY,
    SPEC_KEY,
    STATE_FIELDS,
)
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import StoreTables

FULL_STATUS_COLUMNS = [
    "platform_id",
    "item_id",
    "specs_id",
    "status_id",
    "platform",
    *ITEM_ATTRIBUTES,
    "color",
    "size",
    *STATE_FIELDS,
    "as_of",
]
_COPIES_PER_BUNDLE = 32


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate on the unenforced item key, keeping the row whose attributes sort first."""
    min_attributes = F.expr(f"min(struct({', '.join(ITEM_ATTRIBUTES)})) AS attributes")
    return (
        to_single_partition(items)
        .groupBy(*ITEM_KEY)
        .agg(min_attributes)
        .select(*ITEM_KEY, "attributes.*")
    )


def deduplicate_specs(specs: DataFrame) -> DataFrame:
    """Return one row per SKU with its smallest id, which is the id used for new snapshots."""
    return (
        to_single_partition(specs)
        .groupBy(*SPEC_KEY)
        .agg(F.expr("min(specs_id) AS specs_id"))
    )


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum id, after which new ids are assigned, or 0 for an empty table."""
    return to_single_partition(df).agg(F.max(column)).first()[0] or 0


def with_platform(df: DataFrame, store: StoreTables) -> DataFrame:
    """Add the platform name by joining on `platform_id`, dropping unmatched rows."""
    return df.join(broadcast_if_small(store.platforms), "platform_id")


def with_platform_id(df: DataFrame, store: StoreTables) -> DataFrame:
    """Add the stored platform id by joining on `platform`, dropping unmatched rows."""
    return df.join(broadcast_if_small(store.platforms), "platform")


def sku_items(store: StoreTables, may_broadcast: bool = True) -> DataFrame:
    """Return one row per `specs_id` that has a matching item, with the item's attributes."""
    items = deduplicate_items(store.items)
    return join_dimension(
        store.specs,
        items,
        ITEM_KEY,
        spread_by=["specs_id"],
        may_broadcast=may_broadcast,
    )


def sku_catalog(store: StoreTables) -> DataFrame:
    """Return one row per `specs_id` that has a matching item and platform, with their columns."""
    return with_platform(sku_items(store), store)


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Return the rows with the highest `run_id`."""
    return df.filter(F.col("run_id") == global_max(df, "run_id"))


def timeline_by_arrival(status: DataFrame) -> Timeline:
    """Build a timeline of each SKU's snapshots in ingestion order."""
    return Timeline(status, ["specs_id"], ["status_id"])


def timeline_by_fetch_time(status: DataFrame) -> Timeline:
    """Build a timeline of each SKU's snapshots ordered by fetch time."""
    return Timeline(status, ["specs_id"], ["as_of", "status_id"])


def newest(*columns: str) -> list[Column]:
    """Build aggregates that take `columns` from a group's snapshot with the highest `status_id`.

    One `max_by` per column keeps the aggregation hash-based; a struct would force a sort.
    """
    return exprs(*(f"max_by({name}, status_id) AS {name}" for name in columns))


def first_fetched(value_expr: str) -> Column:
    """Build an aggregate that evaluates a SQL expression on a group's earliest fetched snapshot."""
    return F.expr(f"min_by({value_expr}, struct(as_of, status_id))")


def last_fetched(value_expr: str) -> Column:
    """Build an aggregate that evaluates a SQL expression on a group's latest fetched snapshot."""
    return F.expr(f"max_by({value_expr}, struct(as_of, status_id))")


def latest_snapshots(status: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return each SKU's snapshot with the highest `status_id`, plus any `extra_aggregates`."""
    columns = ("status_id", *STATE_FIELDS, "as_of", "run_id")
    return status.groupBy("specs_id").agg(*newest(*columns), *extra_aggregates)


def latest_by_sku_key(store: StoreTables) -> DataFrame:
    """Return the latest snapshot and the `snapshots` count per `SKU_KEY`, across all its ids."""
    return (
        latest_snapshots(store.status, F.expr("count(*) AS snapshots"))
        .join(with_platform(store.specs, store), "specs_id")
        .groupBy(*SKU_KEY)
        .agg(
            *newest(*STATE_FIELDS, "as_of", "run_id"),
            F.expr("sum(snapshots) AS snapshots"),
        )
    )


def full_status(store: StoreTables) -> DataFrame:
    """Join each snapshot to its SKU, item and platform. An item stored n times yields n rows.

    Duplicate item rows are collapsed into bundles with a row count and exploded after the joins.
    Items with many bundles are split across tasks to limit skew.
    """
    item_bundles = (
        store.items.groupBy(*ITEM_KEY, *ITEM_ATTRIBUTES)
        .count()
        .withColumn(
            "start", F.expr(f"explode(sequence(0, count - 1, {_COPIES_PER_BUNDLE}))")
        )
        .withColumn(
            "copies", F.expr(f"int(least(count - start, {_COPIES_PER_BUNDLE}))")
        )
    )
    skus = join_dimension(store.specs, item_bundles, ITEM_KEY, spread_by=["specs_id"])
    # Materialize for accurate size stats, so a small SKU set is broadcast with no history shuffle.
    enriched_skus = materialize(with_platform(skus, store))
    enriched_skus, status, join_key = split_large_keys(
        enriched_skus, store.status, ["specs_id"], block_rows=8
    )
    history = join_dimension(
        status,
        enriched_skus,
        join_key,
        spread_by=["status_id"],
        sample_from=store.status,
    )
    return history.selectExpr("*", "explode(sequence(1, copies))").select(
        *FULL_STATUS_COLUMNS
    )


def get_sku_history(
    store: StoreTables, specs_ids: Collection[int] | DataFrame
) -> DataFrame:
    """Return `full_status` for a DataFrame of SKU ids, or a short list pushed down to the scans.

    The joins also scan their input to detect hot keys, so the selected SKUs are materialized once.
    If the ids can be broadcast, the history is filtered first so other rows are never shuffled.
    """
    if isinstance(specs_ids, DataFrame):
        sku_filter = specs_ids.select("specs_id").distinct()
        specs = materialize(store.specs.join(sku_filter, "specs_id", "semi"))
        status = store.status
        if is_broadcastable(matched_ids := specs.select("specs_id")):
            status = materialize(status.join(matched_ids, "specs_id", "semi"))
    else:
        sku_filter = F.col("specs_id").isin(*specs_ids)
        specs = store.specs.filter(sku_filter)
        status = store.status.filter(sku_filter)
    return full_status(store._replace(specs=specs, status=status))


def get_observed_sku_history(store: StoreTables, observations: DataFrame) -> DataFrame:
    """Return `full_status` for the stored SKUs that appear in `observations`."""
    observed_skus = with_platform_id(observations.select(*SKU_KEY).distinct(), store)
    matched_specs = join_dimension(
        store.specs, observed_skus, SPEC_KEY, "semi", spread_by=["specs_id"]
    )
    return full_status(store._replace(specs=matched_specs))


def with_spec(snapshots: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the `SPEC_KEY` columns to each snapshot by joining on `specs_id`."""
    return join_dimension(
        snapshots, specs, ["specs_id"], spread_by=["status_id"]
    ).select("status_id", "specs_id", *SPEC_KEY, "run_id", *STATE_FIELDS, "as_of")
