"""Test end-to-end monitor runs against a reference replay, including crash recovery."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.frames import empty_frame, local_frame
from shelfwatch.pages import reading
from shelfwatch.pages.markup import read_layout
from shelfwatch.plans import queries
from shelfwatch.plans.monitor import Monitor
from shelfwatch.sources.files import materialize
from shelfwatch.sources.sinks import RunTable
from shelfwatch.sources.tables import (
    read_run_inputs,
    read_store,
    read_table,
    stream_table,
)
from shelfwatch.store.folder import FolderStore
from shelfwatch.watching.lists import expand_watch_lists
from tests import by_hand
from tests.sample_pages import runway_page
from tests.support import (
    assert_same_rows,
    make_capture_frame,
    write_input_file,
    rows_of,
    stopping_at,
)


def flatten_alerts(runs):
    return [(run.run_id, *alert) for run in runs for alert in run.alerts]


def reopen_monitor(spark, data_dir, folder, **options):
    store = FolderStore(spark, f"{folder}/store", read_store(spark, data_dir))
    return Monitor(store, str(folder), **options)


def follow(spark, data_dir, folder, **options):
    monitor = reopen_monitor(spark, data_dir, folder)
    writer = monitor.follow(
        stream_table(spark, str(folder), "page_captures", **options),
        lambda: read_table(spark, str(folder), "page_captures"),
        lambda: read_table(spark, data_dir, "monitor_runs"),
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return monitor


def test_single_run_matches_reference(spark, data_dir):
    expected = by_hand.monitor(data_dir, choice="all")[0]
    assert_same_rows(queries.monitor_run(spark, data_dir), expected.alerts)


def test_single_pass_catch_up_matches_reference(spark, data_dir):
    expected = [(run.run_id, *run.counts) for run in by_hand.monitor(data_dir)]
    assert_same_rows(queries.monitor_catch_up(spark, data_dir), expected)


def test_streaming_handles_multiple_runs_per_batch(spark, data_dir):
    expected = flatten_alerts(
        by_hand.monitor(data_dir, watched_only=False, choice="all")
    )
    assert_same_rows(queries.incremental_monitor(spark, data_dir), expected)


def test_catch_up_recovers_from_crashes(spark, awkward_dir, tmp_path):
    inputs = read_run_inputs(spark, awkward_dir)
    with stopping_at(FolderStore, "append", lambda _, table, df: table == "status"):
        reopen_monitor(spark, awkward_dir, tmp_path, runs_per_pass=1).catch_up(*inputs)
    with stopping_at(
        RunTable, "replace", lambda _, df, run_ids: "html_body" in df.columns
    ):
        reopen_monitor(spark, awkward_dir, tmp_path, runs_per_pass=3).catch_up(*inputs)
    monitor = reopen_monitor(spark, awkward_dir, tmp_path, runs_per_pass=2)
    report_df = monitor.catch_up(*inputs)

    expected_runs = by_hand.monitor(awkward_dir)
    assert_same_rows(report_df, [(run.run_id, *run.counts) for run in expected_runs])
    assert_same_rows(monitor.alerts.read(), flatten_alerts(expected_runs))
    expected_messages = [
        (run.run_id, len(run.alerts)) for run in expected_runs if run.alerts
    ]
    assert rows_of(monitor.outbox.read(), "run_id", "alert_count") == expected_messages
    reject_counts = Counter(
        run_id for (run_id,) in rows_of(monitor.rejects.read(), "run_id")
    )
    assert reject_counts == {run.run_id: sum(run.counts[1:3]) for run in expected_runs}


def test_streaming_recovers_from_crash_with_duplicate_and_late_captures(
    spark, awkward_dir, tmp_path
):
    captures = pq.read_table(f"{awkward_dir}/page_captures.parquet")
    write_input_file(
        tmp_path, "page_captures", captures.filter(pc.field("run_id") <= 202)
    )
    with stopping_at(
        RunTable, "replace", lambda _, df, run_ids: "new_price" in df.columns
    ):
        follow(spark, awkward_dir, tmp_path)
    write_input_file(
        tmp_path, "page_captures", captures.filter(pc.field("run_id") >= 202)
    )
    late_capture = {
        **captures.slice(0, 1).to_pylist()[0],
        "capture_id": 5000,
        "run_id": 201,
    }
    write_input_file(
        tmp_path,
        "page_captures",
        pa.Table.from_pylist([late_capture] * 2, captures.schema),
    )
    monitor = follow(spark, awkward_dir, tmp_path)
    assert rows_of(monitor.stragglers.read()) == [tuple(late_capture.values())]
    expected_runs = by_hand.monitor(awkward_dir, watched_only=False, choice="all")
    assert_same_rows(monitor.alerts.read(), flatten_alerts(expected_runs))
    assert monitor.rejects.read().count() == sum(run.counts[1] for run in expected_runs)


@pytest.mark.parametrize("limit", ["maxFilesPerTrigger", "maxBytesPerTrigger"])
def test_multi_file_runs_are_not_split_by_trigger_limit(
    spark, awkward_dir, tmp_path, limit
):
    captures = pq.read_table(f"{awkward_dir}/page_captures.parquet")
    is_early_run = pc.field("run_id") == 202
    is_odd_id = pc.bit_wise_and(pc.field("capture_id"), 1) == 1
    for predicate in (is_early_run & is_odd_id, ~is_odd_id, ~is_early_run & is_odd_id):
        write_input_file(tmp_path, "page_captures", captures.filter(predicate))
    with stopping_at(Monitor, "_announce", lambda _, run_ids: run_ids[-1] > 202):
        follow(spark, awkward_dir, tmp_path, **{limit: 1})
    monitor = follow(spark, awkward_dir, tmp_path, **{limit: 1})
    expected_runs = by_hand.monitor(awkward_dir, watched_only=False, choice="all")
    assert_same_rows(monitor.alerts.read(), flatten_alerts(expected_runs))
    assert monitor.stragglers.read().isEmpty()


def test_monitor_starts_from_empty_store(spark, tmp_path):
    def make_page(stock_text):
        return runway_page([("Red", [("M", stock_text)])])

    captures_df = make_capture_frame(
        spark,
        {"run_id": 99, "html": None},
        {"html": make_page("残り2点")},
        {"html": make_page("SOLD OUT")},
        {"html": make_page("残り1点"), "target": "2"},
    )
    watch_lists_df = local_frame(
        spark, [(1, 1, "runway", ["1", "2", "3"])], schemas.WATCH_LISTS
    )
    inputs = watch_lists_df, captures_df, empty_frame(spark, schemas.RUNS)
    monitor = Monitor(FolderStore(spark, f"{tmp_path}/store"), str(tmp_path))
    assert monitor.run(99, "all", *inputs).isEmpty()
    assert monitor.outbox.read().isEmpty()
    alerts = rows_of(
        monitor.run(100, "runway", *inputs), "specs_id", "previous_inventory"
    )
    assert alerts == [(1, 2)]
    assert rows_of(monitor.report()) == [
        (99, 0, 1, 2, 0, 0, 0, 0, 0),
        (100, 3, 0, 1, 2, 2, 3, 1, 1),
    ]

    files_before = set(tmp_path.rglob("*"))
    assert monitor.run(100, "runway", *inputs).count() == 1
    with pytest.raises(ValueError, match="older than the finished run 100"):
        monitor.run(98, "all", *inputs)
    with pytest.raises(ValueError, match="unknown platform choice"):
        monitor.run(101, "minishop", *inputs)
    with pytest.raises(ValueError, match="unknown platform choice"):
        expand_watch_lists(watch_lists_df, "Runway")
    assert set(tmp_path.rglob("*")) == files_before


def test_page_parsing_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    @F.arrow_udf("binary")
    def record_batch_size(pages: pa.Array) -> pa.Array:
        total_bytes.add(pages.nbytes)
        oversized_batches.add(int(pages.nbytes > 5_000_000))
        return pages

    monkeypatch.setattr(
        reading,
        "read_layout",
        lambda html, layout: read_layout(
            record_batch_size(html.cast("binary")), layout
        ),
    )
    captures_df = make_capture_frame(
        spark, *[{"html": runway_page([("Red", [("M", "残り2点")])])}] * 400
    )
    captures_df = materialize(
        captures_df.withColumn("html", F.expr("html || repeat(' ', 100000)"))
    )
    watch_lists_df = local_frame(spark, [(1, 1, "runway", ["1"])], schemas.WATCH_LISTS)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    monitor = Monitor(FolderStore(spark, f"{tmp_path}/store"), str(tmp_path))
    report_df = monitor.catch_up(
        watch_lists_df, captures_df, empty_frame(spark, schemas.RUNS)
    )
    assert rows_of(report_df) == [(100, 400, 0, 0, 1, 1, 400, 0, 0)]
    assert total_bytes.value > 40_000_000 and oversized_batches.value == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
