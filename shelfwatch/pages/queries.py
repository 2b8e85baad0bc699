"""Page jobs over a data directory. Output goes to a new folder under the shared work directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.pages import (
    diagnostics,
    extracts,
    quarantine,
    reading,
    relearning,
    validation,
)
from shelfwatch.pages.markup import Tag
from shelfwatch.pages.minishop import Minishop
from shelfwatch.pages.quarantine import PageIngestion
from shelfwatch.pages.shops import BUILT_IN, Runway, Zozotown
from shelfwatch.sources.files import write_new_table, work_folder
from shelfwatch.sources.tables import read_store, read_table


def _read_captures_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "page_captures"), read_table(
        spark, data_dir, "monitor_runs"
    )


def _ingest_pages(spark: SparkSession, data_dir: str) -> PageIngestion:
    ingestion = PageIngestion(spark, work_folder(spark, "pages"))
    ingestion.take(*_read_captures_and_runs(spark, data_dir))
    return ingestion


def pages_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, typed records from the captured pages, one per colour and size."""
    return _ingest_pages(spark, data_dir).observations.read()


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined pages, each with its failure stage and error."""
    return _ingest_pages(spark, data_dir).rejects.read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined pages with a fallback selector for zozotown's redesigned heading."""
    shops = BUILT_IN.register(
        Zozotown().with_fallback("name", Tag("h1", "p-goods-title"))
    )
    return _ingest_pages(spark, data_dir).replay(
        *_read_captures_and_runs(spark, data_dir), shops
    )


def failing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets whose pages fail in consecutive runs and need a fix rather than a retry."""
    result = reading.read_pages(*_read_captures_and_runs(spark, data_dir))
    return quarantine.find_failing_targets(result.pages)


def extract_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw variants from runway's nested-list pages."""
    captures = read_table(spark, data_dir, "page_captures")
    return reading.raw_variants(captures, Runway()).drop("item_id")


def extract_zozotown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw variants and item ids from zozotown's definition-list pages."""
    return reading.raw_variants(
        read_table(spark, data_dir, "page_captures"), Zozotown()
    )


def platform_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's outcome with minishop registered alongside the built-in shops."""
    shops = BUILT_IN.register(Minishop())
    return reading.dispatch_outcomes(*_read_captures_and_runs(spark, data_dir), shops)


def variant_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parsed pages into one row per colour and size."""
    return extracts.explode_variants(read_table(spark, data_dir, "page_extracts"))


def price_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric list price and selling price of each parsed page."""
    return extracts.select_prices(read_table(spark, data_dir, "page_extracts"))


def item_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item id and canonical URL of each parsed page."""
    return extracts.identify_items(read_table(spark, data_dir, "page_extracts"))


def normalize_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw variants to typed observations, writing pages with invalid ones as rejects."""
    result = validation.normalize_variants(read_table(spark, data_dir, "raw_variants"))
    write_new_table(result.rejects, work_folder(spark, "variant_rejects"))
    return result.observations


def record_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate every raw record, writing accepted and rejected pages separately."""
    validated = validation.validate_records(read_table(spark, data_dir, "raw_records"))
    output_dir = work_folder(spark, "records")
    write_new_table(validated.observations, f"{output_dir}/observations")
    write_new_table(validated.quarantine, f"{output_dir}/quarantine")
    return validated.verdicts


def unchanged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated page bodies and return an index that flags unchanged captures."""
    archive = diagnostics.archive_pages(read_table(spark, data_dir, "page_captures"))
    output_dir = work_folder(spark, "page_archive")
    write_new_table(archive.bodies, f"{output_dir}/bodies")
    return write_new_table(archive.captures, f"{output_dir}/captures")


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSS classes whose frequency shifts between runs, an early sign of a redesign."""
    return diagnostics.detect_layout_drift(read_table(spark, data_dir, "page_captures"))


def stock_wording_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shops' stock texts, showing which are only assumed to mean in stock."""
    return diagnostics.profile_stock_texts(read_table(spark, data_dir, "raw_variants"))


def selector_relearning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new selectors for fields moved by a redesign, with supporting metrics."""
    captures = read_table(spark, data_dir, "page_captures")
    return relearning.propose_selectors(captures, read_store(spark, data_dir))
