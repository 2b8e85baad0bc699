"""Readers for the input tables in a data directory, using explicit schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import schemas
from shelfwatch.sources.files import is_file

TABLE_SCHEMAS = {
    "shop_platforms": schemas.PLATFORMS,
    "shop_items": schemas.ITEMS,
    "sku_specs": schemas.SPECS,
    "sku_status": schemas.STATUS,
    "monitor_runs": schemas.RUNS,
    "watch_lists": schemas.WATCH_LISTS,
    "page_captures": schemas.CAPTURES,
    "page_extracts": schemas.EXTRACTS,
    "raw_variants": schemas.RAW_VARIANTS,
    "raw_records": schemas.RAW_RECORDS,
    "sku_observations": schemas.OBSERVATIONS,
}
STORE_TABLES = ("shop_platforms", "shop_items", "sku_specs", "sku_status")
# By default, the file stream source ignores files over a week older than the latest file.
_UNLIMITED_FILE_AGE = "365000d"


class StoreTables(NamedTuple):
    """The four store tables in dependency order: each references only earlier tables."""

    platforms: DataFrame
    items: DataFrame
    specs: DataFrame
    status: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read `<name>.parquet` as a file stream, passing `options` to Spark's file source."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # A file stream requires a directory or glob, so use braces to match a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    return reader.options(**options).parquet(path)


def read_store(spark: SparkSession, data_dir: str) -> StoreTables:
    """Read the stored platforms, items, SKUs and snapshots from a data directory."""
    return StoreTables(*(read_table(spark, data_dir, name) for name in STORE_TABLES))


def read_run_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the watch lists, captures and runs from a data directory, in that order."""
    names = ("watch_lists", "page_captures", "monitor_runs")
    return [read_table(spark, data_dir, name) for name in names]
