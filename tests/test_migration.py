"""Test migration read volume and data integrity verification."""

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.frames import local_frame, step_function
from shelfwatch.schemas import RUNS
from shelfwatch.store.folder import FolderStore
from shelfwatch.store.migration import migrate
from tests.support import (
    timestamp_at,
    make_file_backed_store,
    rows_of,
    make_small_store,
    stages_of,
)

CORRUPTION_CASES = {
    "lost row": lambda df: df.filter("status_id > 1"),
    "doubled row": lambda df: df.union(df.filter("status_id = 1")),
    "changed value": lambda df: df.fillna(0, "inventory"),
    "wrong run": lambda df: df.withColumn(
        "run_id", F.expr("if(status_id = 2, 9, run_id)")
    ),
}


def make_run_frame(spark, *starts):
    return local_frame(
        spark, [(run_id, timestamp_at(hour), "all") for run_id, hour in starts], RUNS
    )


def test_migration_verification_requires_no_extra_scans(spark, tmp_path):
    source = make_file_backed_store(spark, skus=100, runs=10)
    runs_df = make_run_frame(spark, *((n + 1, n) for n in range(10)))
    with stages_of(spark) as stages:
        report = rows_of(migrate(FolderStore(spark, str(tmp_path)), source, runs_df))
    assert report == [
        (n + 1, 100, 100, 100 * n + 1, 100 * n + 100, 0) for n in range(10)
    ]
    assert sum(stage.inputRecords() for stage in stages) < 4.5 * source.status.count()


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_migration_raises_on_corrupted_history_write(spark, tmp_path, damage):
    class FaultyStore(FolderStore):
        def append(self, table, df):
            super().append(
                table, CORRUPTION_CASES[damage](df) if table == "status" else df
            )

    source = make_small_store(spark, [{}] * 3, specs=[], items=[])
    with pytest.raises(ValueError, match="status differs"):
        migrate(
            FaultyStore(spark, str(tmp_path)), source, make_run_frame(spark, (1, 0))
        )


@pytest.mark.parametrize(
    ("starts", "report"),
    [
        ([(1, 0), (1, 0), (2, 10)], [(1, 6, 1, 1, 2, 0), (2, 2, 2, 4, 5, 1)]),
        ([], [(0, 5, 2, 1, 5, 0)]),
    ],
)
def test_migration_preserves_nulls_and_duplicates(spark, tmp_path, starts, report):
    status_rows = [
        {},
        {"specs_id": None},
        {"status_id": 2},
        {"as_of": None},
        {"specs_id": 2},
    ]
    source = make_small_store(spark, status_rows, [], [])
    store = FolderStore(spark, str(tmp_path))
    assert rows_of(migrate(store, source, make_run_frame(spark, *starts))) == report


def test_migration_of_empty_history_is_idempotent(spark, tmp_path):
    source = make_small_store(spark, [], [], [])
    runs_df = make_run_frame(spark, (1, 0))
    store = FolderStore(spark, str(tmp_path))
    assert migrate(store, source, runs_df).isEmpty()
    files_before = set(tmp_path.rglob("*"))
    assert (
        migrate(store, source, runs_df).isEmpty()
        and set(tmp_path.rglob("*")) == files_before
    )


@pytest.mark.parametrize("count", [0, 32, 33, 200])
def test_step_function_matches_linear_search_with_bounded_conditionals(spark, count):
    steps = [(n // 2 * 3, 1000 - n) for n in range(count)]
    ids = [*range(-1, 2 * count), None]
    run_id_expr = step_function("id", steps, 7)
    actual_df = local_frame(spark, zip(ids), "id bigint").select("id", run_id_expr)
    assert dict(actual_df.collect()) == {
        n: [7, *(value for start, value in steps if n is None or start <= n)][-1]
        for n in ids
    }
    assert str(run_id_expr).count("if(") <= 32
