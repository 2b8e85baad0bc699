"""Track item attribute changes (e.g. name, brand, URL) that the insert-only item table misses."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.frames import union_all
from shelfwatch.operators.timeline import Timeline, following, previous, total_before
from shelfwatch.schemas import ITEM_ATTRIBUTES
from shelfwatch.sources.files import Materializer
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.derived import DerivedTable
from shelfwatch.store.views import deduplicate_items, with_platform

ITEM_VERSIONS = """platform string, item_id string, version_no int, name string, brand string,
    currency string, url string, from_obs_id bigint, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean"""
_ITEM_NATURAL_KEY = ["platform", "item_id"]


class ItemVersions(DerivedTable):
    """SCD Type 2 table of item attributes. Reverting to an earlier value creates a new version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ITEM_VERSIONS, [*_ITEM_NATURAL_KEY, "version_no"])

    def _seed_rows(self, store: StoreTables) -> DataFrame:
        return with_platform(deduplicate_items(store.items), store).selectExpr(
            *_ITEM_NATURAL_KEY,
            "1 AS version_no",
            *ITEM_ATTRIBUTES,
            "bigint(NULL) AS from_obs_id",
            "cast(NULL AS timestamp_ntz) AS valid_from",
            "cast(NULL AS timestamp_ntz) AS valid_to",
            "true AS is_current",
        )

    def _changed_rows(self, run: DataFrame, materializer: Materializer) -> DataFrame:
        start_exprs = ("obs_id AS from_obs_id", "as_of AS valid_from")
        observations = materializer(
            run.selectExpr(
                *_ITEM_NATURAL_KEY, *ITEM_ATTRIBUTES, "obs_id", *start_exprs
            ).distinct()
        )
        # The current version has a null obs_id, so it sorts before the item's observations.
        combined = union_all([self.read().filter("is_current"), observations])
        timeline = Timeline(observations, _ITEM_NATURAL_KEY, ["obs_id"])
        attributes_expr = f"struct({', '.join(ITEM_ATTRIBUTES)})"
        with_previous = timeline.scan(combined, before=previous(attributes_expr))
        version_starts = materializer(
            with_previous.filter(f"before IS DISTINCT FROM {attributes_expr}").drop(
                "before"
            )
        )
        versions = timeline.scan(
            version_starts,
            versions_before=total_before("coalesce(version_no, 1)"),
            replaced_at=following("valid_from"),
        )
        return versions.filter(
            "obs_id IS NOT NULL OR replaced_at IS NOT NULL"
        ).selectExpr(
            *_ITEM_NATURAL_KEY,
            "coalesce(version_no, int(versions_before + 1)) AS version_no",
            *ITEM_ATTRIBUTES,
            "from_obs_id",
            "valid_from",
            "replaced_at AS valid_to",
            "replaced_at IS NULL AS is_current",
        )
