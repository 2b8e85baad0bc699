"""Tests for legacy installations, migration, run rollback and the store's SQL names."""

import uuid

import pytest
from shelfwatch.schemas import RUNS
from shelfwatch.store import queries
from shelfwatch.store.folder import FolderStore
from shelfwatch.store.migration import migrate
from shelfwatch.store.rollback import roll_back_run
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_file_backed_store,
    rows_of,
    make_small_store,
    stages_of,
)

SERIAL = "INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
LEGACY_TABLES = {
    "platforms": f'"platform_id" {SERIAL}, "platform" VARCHAR(99) UNIQUE',
    "items": """"platform_id" INT, "item_id" VARCHAR(99), "name" CLOB, "brand" CLOB,
        "currency" CLOB, "url" CLOB""",
    "specs": f""""specs_id" {SERIAL}, "platform_id" INT, "item_id" VARCHAR(99), "color" CLOB,
        "size" CLOB""",
    "status": f""""status_id" {SERIAL}, "specs_id" INT, "original_price" DOUBLE,
        "current_price" DOUBLE, "inventory" INT, "in_stock" BOOLEAN, "asof" TIMESTAMP""",
}
EXTERNAL_SNAPSHOT_INSERT_SQL = """INSERT INTO "old"."status" ("specs_id", "current_price", "in_stock", "asof")
    VALUES (1, 500, true, '2025-01-06 00:00:00')"""


def test_rollback_deletes_only_skus_and_items_exclusive_to_the_run(spark, tmp_path):
    status = [{"specs_id": n, "run_id": 7} for n in (1, 2, 3)] + [
        {"specs_id": 1, "run_id": 8}
    ]
    specs = [{"item_id": item_id} for item_id in "1233"]
    store = make_small_store(
        spark, status, specs, [{"item_id": item_id} for item_id in "12234"]
    )
    first_output, second_output = (
        FolderStore(spark, f"{tmp_path}/{name}") for name in ("once", "twice")
    )
    roll_back_run(store, 7, first_output)
    assert rows_of(first_output.read("status"), "status_id") == [(4,)]
    assert rows_of(first_output.read("specs"), "specs_id") == [(1,), (4,)]
    assert rows_of(first_output.read("items"), "item_id") == [("1",), ("3",), ("4",)]
    assert roll_back_run(first_output.tables(), 7, second_output).isEmpty()
    assert list(map(rows_of, second_output.tables())) == list(
        map(rows_of, first_output.tables())
    )


def changed_alerts(spark, folder, histories, specs, run_id):
    """Roll back a run in per-SKU (status_id, run_id, price) histories and return alert changes."""
    status = [
        {
            "specs_id": specs_id,
            "status_id": status_id,
            "run_id": run,
            "current_price": price,
        }
        for specs_id, history in histories.items()
        for status_id, run, price in history
    ]
    changes = roll_back_run(
        make_small_store(spark, status, specs), run_id, FolderStore(spark, folder)
    )
    return changes.select("specs_id", "run_id", "action", "previous_price", "new_price")


def test_rollback_finds_adjacent_snapshots_when_runs_interleave(spark, tmp_path):
    histories = {
        1: [(1, 1, 10.0), (2, 9, 20.0), (20, 5, 30.0), (40, 2, 40.0), (41, 3, 50.0)],
        2: [(3, 4, 10.0), (21, 5, 20.0), (42, 6, 30.0), (43, 7, 40.0), (44, 6, 50.0)],
        3: [(4, 4, 10.0), (22, 5, 20.0), (23, 8, 20.0), (24, 5, 20.0), (45, 6, 20.0)],
    }
    assert rows_of(changed_alerts(spark, str(tmp_path), histories, [{}] * 3, 5)) == [
        (1, 2, "corrected", 20.0, 40.0),
        (1, 5, "retracted", 20.0, 30.0),
        (2, 5, "retracted", 10.0, 20.0),
        (3, 8, "raised", 10.0, 20.0),
    ]


def test_rollback_compares_full_histories_for_null_or_duplicate_keys(spark, tmp_path):
    histories = {
        1: [(1, 1, 10.0), (2, None, 20.0), (10, 4, 20.0), (20, 5, 20.0)],
        2: [(None, 1, 10.0), (21, 5, 20.0)],
        3: [(3, 1, 10.0), (4, 2, 20.0), (11, 4, 20.0), (22, 5, 20.0)],
        None: [(12, 4, 10.0), (23, 5, 20.0)],
    }
    specs = [{}, {}, {}, {"specs_id": 3, "color": None}]
    expected = [
        (1, None, "raised", 10.0, 20.0),
        (1, None, "retracted", 10.0, 20.0),
        (2, 5, "retracted", 10.0, 20.0),
        *[(3, 2, "corrected", 10.0, 20.0)] * 2,
    ]
    assert_same_rows(
        changed_alerts(spark, f"{tmp_path}/odd", histories, specs, 5), expected
    )
    assert changed_alerts(spark, f"{tmp_path}/empty", {}, [], None).isEmpty()


def test_rollback_replays_only_adjacent_runs(spark, tmp_path):
    store = make_file_backed_store(spark, skus=100, runs=60)
    with stages_of(spark) as stages:
        changes = rows_of(roll_back_run(store, 30, FolderStore(spark, str(tmp_path))))
    assert [row[:2] for row in changes] == [(30, "retracted")] * 100 + [
        (31, "corrected")
    ] * 100
    assert sum(stage.inputRecords() for stage in stages) < 7 * store.status.count()
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) < 2 * store.status.count()
    )
