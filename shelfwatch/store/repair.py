"""Merge SKUs that were stored under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import join_dimension
from shelfwatch.schemas import SPEC_KEY, STATE_FIELDS
from shelfwatch.sources.files import materialize, write_new_table


def merge_duplicate_skus(specs: DataFrame, status: DataFrame, folder: str) -> DataFrame:
    """Write repaired `specs`, `status` and an `id_map` under `folder`; return counts per old id.

    Snapshots of duplicate SKUs are remapped to the smallest id for their key, then deduplicated
    on all columns except `status_id`, keeping the first. Other SKUs are unchanged.
    """
    spec_keys = specs.groupBy(*SPEC_KEY).agg(
        *exprs("min(specs_id) AS surviving_id", "count(*) AS ids")
    )
    duplicates = join_dimension(
        specs, spec_keys.filter("ids > 1"), SPEC_KEY, spread_by=["specs_id"]
    )
    id_map = write_new_table(
        duplicates.select("specs_id", "surviving_id"), f"{folder}/id_map"
    )
    merged = materialize(
        join_dimension(status, id_map, ["specs_id"], spread_by=["status_id"])
        .groupBy("surviving_id", "run_id", "as_of", *STATE_FIELDS)
        .agg(
            *exprs(
                "min(status_id) AS status_id", "min_by(specs_id, status_id) AS specs_id"
            )
        )
    )
    unaffected = join_dimension(
        status, id_map, ["specs_id"], "anti", spread_by=["status_id"]
    )
    remapped = merged.withColumn("specs_id", F.col("surviving_id")).select(
        *status.columns
    )
    write_new_table(remapped.unionByName(unaffected), f"{folder}/status")
    write_new_table(
        spec_keys.selectExpr("surviving_id AS specs_id", *SPEC_KEY), f"{folder}/specs"
    )

    counts_before = status.groupBy("specs_id").agg(
        F.expr("count(*) AS snapshots_before")
    )
    counts_after = merged.groupBy("specs_id").agg(F.expr("count(*) AS snapshots_kept"))
    return (
        id_map.join(counts_before, "specs_id", "left")
        .join(counts_after, "specs_id", "left")
        .fillna(0)
    )
