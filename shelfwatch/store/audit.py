"""Data quality checks that Parquet cannot enforce: uniqueness, foreign keys and valid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs, union_all
from shelfwatch.operators.skew import INPUT_SPLIT, broadcast_if_small, join_dimension
from shelfwatch.schemas import ITEM_ATTRIBUTES, ITEM_KEY, SPEC_KEY
from shelfwatch.sources.files import write_new_table
from shelfwatch.sources.tables import StoreTables

# Maps table name -> check name -> SQL predicate that is true for failing rows.
CHECKS = {
    "items": {
        "item_repeated": "item_rows > 1",
        "item_conflicting": "conflicting",
        "item_without_platform": "platform IS NULL",
    },
    "specs": {
        "spec_repeated": "spec_rows > 1",
        "spec_without_item": "item_rows IS NULL",
    },
    "status": {
        "status_without_spec": "visible IS NULL",
        "status_hidden": "visible IS NOT TRUE",
        "price_not_positive": "current_price <= 0",
        "price_above_original": "current_price > original_price",
        "stock_contradiction": "in_stock != (inventory > 0)",
    },
}


def find_failing_rows(store: StoreTables) -> DataFrame:
    """Return one row per stored row and failed check, with the stored row serialized as JSON."""
    attributes = f"struct({', '.join(ITEM_ATTRIBUTES)})"
    item_stats = store.items.groupBy(*ITEM_KEY).agg(
        *exprs(
            "count(*) AS item_rows",
            f"min({attributes}) != max({attributes}) AS conflicting",
        )
    )
    spec_counts = store.specs.groupBy(*SPEC_KEY).agg(F.expr("count(*) AS spec_rows"))
    platforms = broadcast_if_small(store.platforms)
    items = join_dimension(
        store.items, item_stats, ITEM_KEY, spread_by=["name", INPUT_SPLIT]
    )
    specs = join_dimension(
        store.specs, item_stats, ITEM_KEY, "left", spread_by=["specs_id"]
    )
    visibility = specs.join(platforms, "platform_id", "left").selectExpr(
        "specs_id", "item_rows IS NOT NULL AND platform IS NOT NULL AS visible"
    )
    annotated = {
        "items": items.join(platforms, "platform_id", "left"),
        "specs": join_dimension(
            specs,
            spec_counts,
            SPEC_KEY,
            spread_by=["specs_id"],
            sample_from=store.specs,
        ),
        "status": join_dimension(
            store.status, visibility, ["specs_id"], "left", spread_by=["status_id"]
        ),
    }
    return union_all(
        _apply_checks(annotated[table], table, getattr(store, table).columns)
        for table in CHECKS
    )


def _apply_checks(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    checks = CHECKS[table]
    check_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in checks.items()
    )
    row_json = F.to_json(
        F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return df.filter(" OR ".join(checks.values())).select(
        F.expr(f"explode(array_compact(array({check_exprs}))) AS check_name"),
        F.lit(table).alias("table_name"),
        row_json.alias("stored_row"),
    )


def audit(store: StoreTables, path: str) -> DataFrame:
    """Write the failing rows to `path` and return the checked and failed row counts per check."""
    failures = write_new_table(find_failing_rows(store), path)
    checked_counts = union_all(
        getattr(store, table)
        .agg(F.expr("count(*) AS checked_rows"))
        .select(F.explode(F.lit(list(checks))).alias("check_name"), "checked_rows")
        for table, checks in CHECKS.items()
    )
    failed_counts = failures.groupBy("check_name").agg(
        F.expr("count(*) AS failed_rows")
    )
    return checked_counts.join(failed_counts, "check_name", "left").fillna(0)
