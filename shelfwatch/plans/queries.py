"""End-to-end monitoring jobs over a data directory, each using its own copy of the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.pages.shops import ALL_PLATFORMS
from shelfwatch.plans.monitor import Monitor
from shelfwatch.sources.files import work_folder
from shelfwatch.sources.tables import (
    read_run_inputs,
    read_store,
    read_table,
    stream_table,
)
from shelfwatch.store.folder import create_working_copy


def _create_monitor(spark: SparkSession, data_dir: str) -> Monitor:
    return Monitor(
        create_working_copy(read_store(spark, data_dir)), work_folder(spark, "monitor")
    )


def monitor_run(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    choice: str = ALL_PLATFORMS,
) -> DataFrame:
    """Process one run, by default the earliest captured, and return its alerts."""
    monitor = _create_monitor(spark, data_dir)
    watch_lists, captures, runs = read_run_inputs(spark, data_dir)
    if run_id is None:
        run_id = captures.agg(F.min("run_id")).first()[0]
    if run_id is None:
        return monitor.alerts.read().drop("run_id")
    return monitor.run(run_id, choice, watch_lists, captures, runs)


def monitor_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all captured runs in order and return per-run metrics."""
    return _create_monitor(spark, data_dir).catch_up(*read_run_inputs(spark, data_dir))


def incremental_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available capture files as a stream and return the alerts by run."""
    monitor = _create_monitor(spark, data_dir)
    captures = stream_table(spark, data_dir, "page_captures")
    readers = (
        partial(read_table, spark, data_dir, name)
        for name in ("page_captures", "monitor_runs")
    )
    monitor.follow(captures, *readers).trigger(
        availableNow=True
    ).start().awaitTermination()
    return monitor.alerts.read()
