"""Page diagnostics: duplicate bodies, layout drift and stock text patterns."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import strip
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import join_dimension, spread
from shelfwatch.operators.timeline import Timeline, previous
from shelfwatch.pages.markup import class_tokens
from shelfwatch.pages.shops import BUILT_IN, Shop, Shops
from shelfwatch.schemas import TARGET_KEY
from shelfwatch.sources.files import materialize


class PageArchive(NamedTuple):
    """Deduplicated page bodies and an index mapping captures to bodies."""

    bodies: DataFrame
    captures: DataFrame


def archive_pages(captures_df: DataFrame) -> PageArchive:
    """Deduplicate bodies by SHA-256 and flag those unchanged since the target's previous fetch."""
    hashed_df = captures_df.filter("html IS NOT NULL").withColumn(
        "digest", F.expr("sha2(html, 256)")
    )
    bodies_df = top_n_per_key(hashed_df, ["digest"], ["capture_id"], 1).selectExpr(
        "capture_id AS body_capture_id", "digest", "html"
    )
    fetches_df = materialize(
        hashed_df.selectExpr(
            "capture_id",
            "run_id",
            *TARGET_KEY,
            "digest",
            "bigint(octet_length(html)) html_bytes",
        ).distinct()
    )
    first_captures_df = fetches_df.groupBy("digest").agg(
        F.expr("min(capture_id) AS body_capture_id")
    )
    lagged_df = Timeline(fetches_df, TARGET_KEY, ["run_id", "capture_id"]).scan(
        fetches_df, before=previous("struct(capture_id, digest)")
    )
    index_df = join_dimension(
        lagged_df,
        first_captures_df,
        ["digest"],
        spread_by=["capture_id"],
        sample_from=fetches_df,
    ).selectExpr(
        "capture_id",
        "body_capture_id",
        "html_bytes",
        "before.capture_id AS previous_capture_id",
        "before.digest <=> digest AS unchanged",
    )
    return PageArchive(bodies_df, index_df)


def detect_layout_drift(
    captures_df: DataFrame, min_change: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find CSS classes whose share of a shop's pages changes by `min_change` or more between runs."""
    pages_df = (
        spread(captures_df.filter("html != ''"))
        .select(
            "capture_id", "platform", "run_id", class_tokens("html").alias("tokens")
        )
        .dropDuplicates(["capture_id"])
    )
    # Append a null token to every page to compute page totals in the same aggregation.
    token = F.expr("explode(concat(tokens, array(string(NULL))))")
    counts_df = materialize(
        pages_df.withColumn("class_token", token)
        .groupBy("platform", "run_id", "class_token")
        .count()
    )
    run_window = "OVER (PARTITION BY platform ORDER BY run_id)"
    run_pairs_df = (
        counts_df.filter("class_token IS NULL")
        .selectExpr(
            "platform",
            f"""struct(run_id, lag(run_id) {run_window} AS previous_run_id,
                       count AS pages, lag(count) {run_window} AS previous_pages) AS step""",
        )
        .filter("step.previous_run_id IS NOT NULL")
        .withColumn(
            "run_id", F.expr("explode(array(step.run_id, step.previous_run_id))")
        )
    )
    token_counts_df = counts_df.filter("class_token IS NOT NULL")
    comparison_df = (
        join_dimension(
            token_counts_df,
            run_pairs_df,
            ["platform", "run_id"],
            spread_by=["class_token"],
        )
        .groupBy("platform", "step", "class_token")
        .agg(
            *exprs(
                "sum(if(run_id = step.run_id, count, 0)) AS hits",
                "sum(if(run_id = step.run_id, 0, count)) AS previous_hits",
            )
        )
        .select(
            "platform",
            "step.run_id",
            "class_token",
            "step.previous_run_id",
            "step.pages",
            "hits",
            "step.previous_pages",
            "previous_hits",
        )
    )
    current_pages = "cast(pages AS decimal(19))"
    previous_pages = "cast(previous_pages AS decimal(19))"
    return comparison_df.filter(
        f"""abs(hits * {previous_pages} - previous_hits * {current_pages}) * {min_change.denominator}
            >= {current_pages} * {previous_pages} * {min_change.numerator}"""
    )


def profile_stock_texts(variants_df: DataFrame, shops: Shops = BUILT_IN) -> DataFrame:
    """Count stock text patterns (digits masked) by the status the shop's extractor assigns."""
    stock_text = F.col("stock_text")

    def classify_stock(shop: Shop):
        return (
            F.when(~shop.in_stock(stock_text), "sold_out")
            .when(shop.inventory(stock_text).isNotNull(), "counted")
            .otherwise("assumed_in_stock")
        )

    return (
        variants_df.filter(F.col("platform").isin(shops.names) & stock_text.isNotNull())
        .withColumn("stock_text", strip(stock_text))
        .groupBy(
            "platform",
            F.regexp_replace(stock_text, "[0-9０-９]+", "#").alias("wording"),
            shops.by_platform(classify_stock).alias("reading"),
        )
        .agg(
            *exprs(
                "count(*) AS variants",
                "count(DISTINCT page_no) AS pages",
                "min(variant_id) AS first_variant_id",
            )
        )
    )
