"""Quarantine failed pages and replay them once an extractor is fixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import INPUT_SPLIT, join_dimension
from shelfwatch.pages.reading import read_pages
from shelfwatch.pages.shops import BUILT_IN, Shops
from shelfwatch.sources.files import materialize, scratch
from shelfwatch.sources.sinks import BatchLog, RunTable, distinct_runs

REJECTS = """capture_id bigint, run_id bigint, platform string, target string, stage string,
    error string"""


class PageIngestion:
    """The output tables of page ingestion, stored under one folder.

    `observations` and `rejects` are stored by run. `recovered` holds the observations
    produced by replaying rejected pages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.observations = RunTable(
            spark, f"{folder}/observations", schemas.PAGE_OBSERVATIONS
        )
        self.rejects = RunTable(spark, f"{folder}/rejects", REJECTS)
        self.recovered = BatchLog(
            spark, f"{folder}/recovered", schemas.PAGE_OBSERVATIONS
        )

    def take(
        self, captures_df: DataFrame, runs_df: DataFrame, shops: Shops = BUILT_IN
    ) -> None:
        """Ingest complete runs of captures, overwriting any existing rows for those runs."""
        with scratch(self._spark) as materializer:
            parsed = read_pages(captures_df, runs_df, shops).materialized(materializer)
            run_ids = distinct_runs(parsed.rows)
            self.observations.replace(parsed.observations, run_ids)
            self.rejects.replace(parsed.rejects, run_ids)

    def replay(
        self, captures_df: DataFrame, runs_df: DataFrame, shops: Shops
    ) -> DataFrame:
        """Reprocess rejected pages with the corrected `shops` and return each page's outcome.

        Only new observations are appended, and before their pages are removed from `rejects`,
        so an interrupted or repeated replay neither loses nor duplicates data.
        """
        with scratch(self._spark) as materializer:
            rejects_df = materializer(self.rejects.read())
            run_ids = distinct_runs(rejects_df)
            rejected_captures_df = join_dimension(
                captures_df.filter(F.col("run_id").isin(run_ids)),
                rejects_df.select("capture_id"),
                ["capture_id"],
                "semi",
                spread_by=[INPUT_SPLIT],
            )
            parsed = read_pages(rejected_captures_df, runs_df, shops).materialized(
                materializer
            )
            new_observations_df = parsed.observations.join(
                self.recovered.read(), "capture_id", "anti"
            )
            if not new_observations_df.isEmpty():
                self.recovered.append(new_observations_df)
            not_replayed_df = rejects_df.join(parsed.pages, "capture_id", "anti")
            self.rejects.replace(parsed.rejects.unionByName(not_replayed_df), run_ids)
            new_status_df = parsed.totals.selectExpr(
                "capture_id", "stage AS new_stage", "variants AS recovered_variants"
            )
            old_status_df = rejects_df.selectExpr(
                "capture_id", "run_id", "platform", "stage AS old_stage"
            )
            return materialize(old_status_df.join(new_status_df, "capture_id"))


def find_failing_targets(pages_df: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find targets with no valid page in their last `min_runs` or more captured runs.

    `pages_df` has one row per capture with its `stage`. The latest capture's stage is reported.
    """
    last_success_expr = (
        "max(if(passed, run_id, NULL)) OVER (PARTITION BY platform, target)"
    )
    return (
        pages_df.groupBy(*schemas.TARGET_KEY, "run_id")
        .agg(
            *exprs(
                "bool_or(stage IS NULL) AS passed", "max_by(stage, capture_id) AS stage"
            )
        )
        .withColumn("last_good_run_id", F.expr(last_success_expr))
        .filter("last_good_run_id IS NULL OR run_id > last_good_run_id")
        .groupBy(*schemas.TARGET_KEY, "last_good_run_id")
        .agg(*exprs("count(*) AS failed_runs", "max_by(stage, run_id) AS stage"))
        .filter(f"failed_runs >= {min_runs:d}")
    )
