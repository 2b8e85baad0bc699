"""Roll back an incorrectly extracted run after later runs have been loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.alerts.detection import ALERT_COLUMNS, alerts_by_run
from shelfwatch.operators.frames import exprs, union_all
from shelfwatch.operators.skew import INPUT_SPLIT, to_single_partition, join_dimension
from shelfwatch.schemas import ITEM_KEY
from shelfwatch.sources.files import materialize, scratch
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.base import Store
from shelfwatch.store.migration import copy_into
from shelfwatch.store.views import with_platform


def roll_back_run(tables: StoreTables, run_id: int | None, target: Store) -> DataFrame:
    """Copy the tables to a new store, excluding one run, and return the alerts that change.

    Removes the run's snapshots, then any SKUs this leaves without snapshots, then any items this
    leaves without SKUs. An alert's `action` is `retracted`, `raised` or `corrected`. Retracted
    alerts have their old values and the others their new values. An unknown run changes nothing.
    """
    is_rolled_back = F.col("run_id").eqNullSafe(run_id)
    removed_snapshots = materialize(tables.status.filter(is_rolled_back))
    affected_skus = materialize(
        _find_affected_skus(tables, is_rolled_back, removed_snapshots)
    )
    specs = tables.specs.join(affected_skus, "specs_id", "left").fillna(
        False, "emptied"
    )
    item_flags = specs.groupBy(*ITEM_KEY).agg(F.bool_and("emptied").alias("emptied"))
    with scratch(target.spark) as materializer:
        removed_items = materializer(item_flags.filter("emptied"))
        remaining = tables._replace(
            items=join_dimension(
                tables.items, removed_items, ITEM_KEY, "anti", spread_by=[INPUT_SPLIT]
            ),
            specs=specs.filter("NOT emptied"),
            status=tables.status.filter(~is_rolled_back),
        )
        written = copy_into(target, remaining)
    snapshots_in_range = materialize(
        _get_snapshots_in_range(written.status, affected_skus)
    )

    def compute_alerts(store: StoreTables, history: DataFrame, alias: str) -> DataFrame:
        alerts = alerts_by_run(store._replace(status=history))
        return alerts.select(
            "run_id", "specs_id", F.struct(*ALERT_COLUMNS).alias(alias)
        )

    action_expr = """CASE WHEN after IS NULL THEN 'retracted' WHEN before IS NULL THEN 'raised'
                ELSE 'corrected' END AS action"""
    return (
        compute_alerts(
            tables, union_all([snapshots_in_range, removed_snapshots]), "before"
        )
        .join(
            compute_alerts(written, snapshots_in_range, "after"),
            ["run_id", "specs_id"],
            "full",
        )
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "run_id", action_expr, "specs_id", "coalesce(after, before) AS alert"
        )
        .select("run_id", "action", "specs_id", "alert.*")
    )


def _find_affected_skus(
    tables: StoreTables, is_rolled_back: Column, removed_snapshots: DataFrame
) -> DataFrame:
    """Return the SKUs that lose snapshots, with the surrounding range `first_run` to `last_run`.

    Alerts compare consecutive snapshots, so they can only change between a SKU's last snapshot
    before the removed ids and its first one after them. The range covers the runs of all these
    snapshots, even if runs interleave. It does not apply to an `irregular` SKU: one that has
    snapshots with a null status or run id, or any SKU if the catalog contains duplicate ids.
    """
    first_id, last_id = (
        to_single_partition(removed_snapshots)
        .agg(F.min("status_id"), F.max("status_id"))
        .first()
    )
    status_id = F.col("status_id")
    previous_run = F.max_by("run_id", F.when(status_id < first_id, status_id))
    next_run = F.min_by("run_id", F.when(status_id > last_id, status_id))
    run_in_range = F.when(status_id.between(first_id, last_id), F.col("run_id"))
    has_null_ids = F.expr("bool_or(status_id IS NULL OR run_id IS NULL)")
    skus = tables.status.groupBy("specs_id").agg(
        F.bool_or(is_rolled_back).alias("touched"),
        F.bool_and(is_rolled_back).alias("emptied"),
        F.least(previous_run, F.min(run_in_range), next_run).alias("first_run"),
        F.greatest(previous_run, F.max(run_in_range), next_run).alias("last_run"),
        (has_null_ids | F.lit(_has_duplicate_ids(tables))).alias("irregular"),
    )
    return skus.filter("touched").drop("touched")


def _has_duplicate_ids(tables: StoreTables) -> bool:
    """Return whether duplicate SKU or platform ids produce multiple rows for any SKU."""
    sku_counts = with_platform(tables.specs, tables).groupBy("specs_id").count()
    return not sku_counts.filter("count > 1").isEmpty()


def _get_snapshots_in_range(status: DataFrame, affected_skus: DataFrame) -> DataFrame:
    """Return each affected SKU's snapshots in its run range, or all of them if `irregular`."""
    range_aggregates = exprs("min(first_run)", "max(last_run)", "bool_or(irregular)")
    first_run, last_run, any_irregular = (
        to_single_partition(affected_skus).agg(*range_aggregates).first()
    )
    if not any_irregular:
        # This filter is pushed down to the scan, pruning runs outside the overall range.
        status = status.filter(F.col("run_id").between(first_run, last_run))
    return (
        join_dimension(status, affected_skus, ["specs_id"], spread_by=["status_id"])
        .filter("irregular OR run_id BETWEEN first_run AND last_run")
        .select(*status.columns)
    )
