"""Convert captured pages to observations and rejects, parsing each page once.

Pages are parsed map-side. Only the extracted texts are shuffled, by `capture_id`,
so a frequently fetched target does not cause partition skew.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import broadcast_if_small, spread
from shelfwatch.pages.markup import read_layout
from shelfwatch.pages.shops import BUILT_IN, Shop, Shops
from shelfwatch.pages.validation import variants_to_records, cast_records
from shelfwatch.schemas import RECORD_FIELDS
from shelfwatch.sources.files import Materializer

PAGE_COLUMNS = ["capture_id", "run_id", "platform", "target"]
HTML_BYTES_PER_BATCH = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def extract_pages(captures: DataFrame, shops: Shops = BUILT_IN) -> DataFrame:
    """Return one row per distinct capture, with raw `variants` or a `failure` (stage, error)."""
    platform = F.col("platform")
    target = F.col("target")
    html = F.col("html")
    shop_cols = {shop.name: f"page_{index}" for index, shop in enumerate(shops)}
    parsed = (
        spread(captures)
        .withColumns(
            {
                shop_cols[shop.name]: read_layout(
                    F.when(platform == shop.name, html), shop.layout
                )
                for shop in shops
            }
        )
        .selectExpr(
            *PAGE_COLUMNS, "as_of", "html IS NOT NULL AS fetched", *shop_cols.values()
        )
        .dropDuplicates(["capture_id"])
    )
    first_item_id = F.expr("get(variants, 0).item_id")
    extracted = parsed.withColumns(
        {
            "registered": platform.isin(shops.names),
            "missing": shops.by_platform(
                lambda shop: F.col(f"{shop_cols[shop.name]}.missing")
            ),
            "variants": shops.by_platform(
                lambda shop: shop.variants(F.col(shop_cols[shop.name]))
            ),
        }
    ).withColumn(
        "item_id", shops.by_platform(lambda shop: shop.item_id(target, first_item_id))
    )
    failure_expr = """cast(CASE
        WHEN NOT registered THEN ('dispatch', 'no extractor is registered for the platform')
        WHEN NOT fetched THEN ('acquire', 'the fetch brought no page')
        WHEN size(missing) > 0 THEN ('extract', 'missing elements: ' || array_join(missing, ', '))
        WHEN exists(variants, v -> v.stock_text IS NULL)
            THEN ('extract', 'a variant has no stock text of its own')
        WHEN size(variants) > 0 AND item_id IS NULL THEN ('extract', 'the page has no item id')
        END AS struct<stage: string, error: string>)"""
    return extracted.withColumn("failure", F.expr(failure_expr)).selectExpr(
        *PAGE_COLUMNS,
        "as_of",
        "failure",
        "if(failure IS NULL, variants, NULL) AS variants",
    )


def raw_variants(captures: DataFrame, shop: Shop) -> DataFrame:
    """Return the unvalidated texts of every colour and size on one shop's parseable pages."""
    pages = extract_pages(captures.filter(F.col("platform") == shop.name), Shops(shop))
    # Use an outer explode; otherwise Spark builds each array a second time to filter on its size.
    return pages.selectExpr("capture_id", "inline_outer(variants)").filter(
        "color_pos IS NOT NULL"
    )


class ReadPages(NamedTuple):
    """The result of `read_pages`: one row per variant, or a single row for a page without any.

    Every row carries its page's `stage` and `error`. Call `materialized` before using more
    than one of the views to avoid reparsing the pages.
    """

    rows: DataFrame

    def materialized(self, keep: Materializer) -> "ReadPages":
        """Parse the pages eagerly, limiting each Arrow batch to a few MB of HTML.

        The limit is a session setting, so it is lowered for this write and then restored.
        """
        spark = self.rows.sparkSession
        original_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
        limit = min(spark._jconf.arrowMaxBytesPerBatch(), HTML_BYTES_PER_BATCH)
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, limit)
        try:
            return ReadPages(keep(self.rows))
        finally:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, original_limit)

    @property
    def observations(self) -> DataFrame:
        """The typed records from valid pages."""
        valid_rows = self.rows.filter("stage IS NULL AND variant_no IS NOT NULL")
        return valid_rows.select(
            "capture_id", "color_pos", "size_pos", "run_id", *RECORD_FIELDS
        )

    @property
    def pages(self) -> DataFrame:
        """One row per page; `stage` and `error` are null for valid pages."""
        first_rows = self.rows.filter("coalesce(variant_no, 0) = 0")
        return first_rows.select(*PAGE_COLUMNS, "stage", "error")

    @property
    def rejects(self) -> DataFrame:
        """One row per page that failed."""
        return self.pages.filter("stage IS NOT NULL")

    @property
    def totals(self) -> DataFrame:
        """One row per page, with its `stage` and aggregates over its observations."""
        return self.rows.groupBy("capture_id", "platform", "stage").agg(
            *exprs(
                "count(variant_no) FILTER (WHERE stage IS NULL) AS variants",
                "count_if(stage IS NULL AND in_stock) AS in_stock_variants",
                "min(current_price) FILTER (WHERE stage IS NULL) AS min_price",
            )
        )


def read_pages(
    captures: DataFrame, runs: DataFrame, shops: Shops = BUILT_IN
) -> ReadPages:
    """Extract and validate captured pages. An invalid variant fails only its own page.

    A page is rejected at its first failing stage: `dispatch` (unknown platform), `acquire` (no
    HTML), `extract` (missing element) or `validate` (invalid value). A page without a
    timestamp defaults to the start time of its run.
    """
    run_starts = broadcast_if_small(runs.select("run_id", "started_at"))
    variants = (
        extract_pages(captures, shops)
        .join(run_starts, "run_id", "left")
        .selectExpr(
            *PAGE_COLUMNS,
            "platform AS captured_platform",
            "coalesce(as_of, started_at) AS as_of",
            "failure",
            "posexplode_outer(variants) AS (variant_no, variant)",
        )
        .select("*", "variant.*")
    )
    # Each window partition is bounded: it holds one page's variants, which fit in a single row.
    first_error_expr = """min_by(bad_fields, if(bad_fields != '', variant_no, NULL))
        OVER (PARTITION BY capture_id)"""
    records = cast_records(variants_to_records(variants, shops)).withColumns(
        {"platform": F.col("captured_platform"), "first_bad": F.expr(first_error_expr)}
    )
    return ReadPages(
        records.selectExpr(
            "capture_id",
            "run_id",
            "target",
            "variant_no",
            "color_pos",
            "size_pos",
            *RECORD_FIELDS,
            "coalesce(failure.stage, nvl2(first_bad, 'validate', NULL)) AS stage",
            "coalesce(failure.error, 'bad fields: ' || first_bad) AS error",
        )
    )


def dispatch_outcomes(captures: DataFrame, runs: DataFrame, shops: Shops) -> DataFrame:
    """Return each capture's outcome (loaded, rejected or unregistered) and variant metrics."""
    return read_pages(captures, runs, shops).totals.selectExpr(
        "capture_id",
        "platform",
        """CASE WHEN stage IS NULL THEN 'loaded' WHEN stage = 'dispatch' THEN 'unregistered'
           ELSE 'rejected' END AS outcome""",
        "variants",
        "in_stock_variants",
        "min_price",
    )
