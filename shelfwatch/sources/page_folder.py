"""Ingestion of a fetcher's output directory.

The directory contains `manifest` (JSON Lines, one per fetch) and `pages/<capture_id>.html` in
UTF-8. A failed fetch has a manifest entry but no file.

The pages directory is never listed. Executors open the files named in their manifest partitions
with PyArrow, which supports local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.skew import partition_count
from shelfwatch.sources.files import qualify_path, scratch
from shelfwatch.sources.sinks import RunTable, distinct_runs

PAGES_PER_TASK = 10_000
_BATCH_BYTES = 32 << 20

MANIFEST = "capture_id bigint, run_id bigint, platform string, target string, as_of timestamp_ntz"


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per fetch. Fail on malformed lines rather than silently dropping pages."""
    manifest = (
        spark.read.schema(MANIFEST)
        .option("mode", "FAILFAST")
        .json(f"{folder}/manifest")
    )
    return manifest.distinct()


def _with_html(manifest: DataFrame, folder: str) -> DataFrame:
    """Add an `html` column with each page's content, or null if its file is missing."""
    spark = manifest.sparkSession
    pages_uri = re.sub(r"\As3[an]:", "s3:", qualify_path(spark, f"{folder}/pages"))

    def read_html_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, pages_dir = FileSystem.from_uri(pages_uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for row_number, capture_id in enumerate(batch["capture_id"].to_pylist(), 1):
                try:
                    with file_system.open_input_stream(
                        f"{pages_dir}/{capture_id}.html"
                    ) as file:
                        bodies.append(file.read())
                        buffered_bytes += len(bodies[-1])
                except FileNotFoundError:
                    bodies.append(None)
                if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                    batch_slice = batch[row_number - len(bodies) : row_number]
                    yield batch_slice.append_column(
                        "html", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    num_partitions = max(manifest.count() // PAGES_PER_TASK, partition_count(spark))
    partitioned = manifest.repartitionByRange(num_partitions, "run_id", "capture_id")
    captures = partitioned.mapInArrow(read_html_files, f"{MANIFEST}, html binary")
    return captures.withColumn("html", F.col("html").cast("string"))


def import_page_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Load the fetches in `folder` into a captures table, overwriting their runs, and return it."""
    table = RunTable(spark, table_path, schemas.CAPTURES)
    with scratch(spark) as materialize:
        manifest = materialize(read_manifest(spark, folder))
        table.replace(_with_html(manifest, folder), distinct_runs(manifest))
    return table.read()


def page_checksums(captures: DataFrame) -> DataFrame:
    """Return each page's size and SHA-256 for validating an import against its source."""
    return captures.selectExpr(
        "capture_id",
        "run_id",
        "platform",
        "target",
        "as_of",
        "html IS NOT NULL AS has_page",
        "bigint(octet_length(html)) AS html_bytes",
        "sha2(html, 256) AS html_sha256",
    )
