"""Tests for loading folder and database stores and maintaining their tables."""

import pytest

from shelfwatch.operators.frames import local_frame
from shelfwatch.schemas import STATE_FIELDS
from shelfwatch.sources.sinks import BatchLog
from shelfwatch.store.audit import audit
from shelfwatch.store.current_state import CurrentState
from shelfwatch.store.folder import FolderStore
from shelfwatch.store.item_versions import ItemVersions
from shelfwatch.store.repair import merge_duplicate_skus
from shelfwatch.store.retention import TieredHistory
from shelfwatch.store.views import (
    FULL_STATUS_COLUMNS,
    full_status,
    get_sku_history,
    get_observed_sku_history,
)
from tests.support import (
    NO_BROADCAST_CONF,
    timestamp_at,
    make_observation_frame,
    make_file_backed_store,
    rows_of,
    settings,
    make_small_store,
    stages_of,
    make_status_frame,
    stopping_at,
)

LONG_NAME = "長い'名前😀\n" * 6000


def test_shallow_copy_cannot_be_opened_without_its_original(spark, tmp_path):
    original = make_small_store(spark)
    FolderStore(spark, str(tmp_path), copy_of=original).append("items", original.items)
    assert (
        FolderStore(spark, str(tmp_path), copy_of=original).read("items").count() == 2
    )
    with pytest.raises(ValueError, match="extends other tables"):
        FolderStore(spark, str(tmp_path))


def test_full_status_fans_out_snapshots_for_heavily_duplicated_item(
    spark, without_broadcast
):
    items = [{}] * 1000 + [{"name": f"Name {number}"} for number in range(30)]
    counts = (
        full_status(make_small_store(spark, [{}] * 40, items=items))
        .groupBy("status_id")
        .count()
    )
    assert rows_of(counts) == [(status_id, 1030) for status_id in range(1, 41)]


def test_sku_history_deduplicates_id_list(spark):
    store = make_small_store(
        spark, [{}, {"specs_id": 2}, {}], specs=[{}, {"size": "L"}]
    )
    assert rows_of(get_sku_history(store, [1, 1, 9]), "status_id", "name") == [
        (1, "Coat"),
        (3, "Coat"),
    ]
    assert get_sku_history(store, []).isEmpty()


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_sku_history_handles_id_dataframe_with_nulls_and_duplicates(spark, joins):
    status = [
        {},
        {"status_id": 1},
        {"specs_id": 2},
        {"specs_id": 3},
        {"specs_id": None},
    ]
    specs = [{}, {"color": None}, {}, {"specs_id": 2}, {"specs_id": None}]
    store = make_small_store(spark, status, specs)
    ids = local_frame(spark, [(1,), (1,), (2,), (9,), (None,)], "specs_id bigint")
    with settings(spark, joins):
        history = get_sku_history(store, ids).fillna("?", "color")
        assert rows_of(history, "status_id", "color") == [(1, "Red")] * 2 + [
            (3, "?"),
            (3, "Red"),
        ]
        empty_history = get_sku_history(store, ids.limit(0))
        assert (empty_history.columns, empty_history.count()) == (
            FULL_STATUS_COLUMNS,
            0,
        )


def test_sku_history_evaluates_id_dataframe_once(spark, without_broadcast):
    snapshots = make_file_backed_store(spark, skus=100, runs=200).status
    ids = snapshots.groupBy("specs_id").count().filter("count > 1")
    with stages_of(spark) as stages:
        assert get_sku_history(make_small_store(spark, [{}, {}]), ids).count() == 2
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * snapshots.count()


def test_sku_history_scans_once_without_shuffling_unrequested_skus(spark):
    store = make_file_backed_store(spark, skus=100, runs=200)
    ids = local_frame(spark, [(7,), (8,)], "specs_id bigint")
    # The threshold allows broadcasting the IDs, but not the SKUs with their descriptions.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        with stages_of(spark) as stages:
            assert len(get_sku_history(store, ids).collect()) == 400
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * store.status.count()
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < 0.1 * store.status.count()
    )


def test_observed_sku_history_is_empty_with_all_columns_when_no_sku_matches(spark):
    history = get_observed_sku_history(
        make_small_store(spark, [{}]), make_observation_frame(spark, {"size": "XL"})
    )
    assert (history.columns, history.count()) == (FULL_STATUS_COLUMNS, 0)


@pytest.mark.parametrize(("kind", "size"), [(CurrentState, 1), (ItemVersions, 3)])
def test_merging_a_run_is_idempotent(spark, tmp_path, kind, size):
    store = make_small_store(spark, [{}])
    observations = make_observation_frame(spark, {"name": "New"}, {})
    kind(spark, str(tmp_path)).update(store, observations)
    table = kind(spark, str(tmp_path))
    before = rows_of(table.read())
    table.update(store, observations)
    assert rows_of(table.read()) == before and len(before) == size


def test_merge_duplicate_skus_repairs_store_and_is_idempotent(spark, tmp_path):
    shared_fields = {"run_id": 1, "as_of": timestamp_at(0)}
    snapshots = [{"specs_id": n, **shared_fields} for n in (2, 1, 3, 3, 9)] + [
        {"specs_id": 2}
    ]
    corrupt_store = make_small_store(spark, snapshots, specs=[{}, {}, {"size": "L"}])
    report = merge_duplicate_skus(
        corrupt_store.specs, corrupt_store.status, f"{tmp_path}/once"
    )
    assert rows_of(report) == [(1, 1, 1, 0), (2, 1, 2, 2)]
    specs, status = (
        spark.read.parquet(f"{tmp_path}/once/{name}") for name in ("specs", "status")
    )
    assert rows_of(specs, "specs_id", "size") == [(1, "M"), (3, "L")]
    assert rows_of(status, "status_id", "specs_id") == [
        (1, 1),
        (3, 3),
        (4, 3),
        (5, 9),
        (6, 1),
    ]
    assert merge_duplicate_skus(specs, status, f"{tmp_path}/twice").isEmpty()
    assert rows_of(spark.read.parquet(f"{tmp_path}/twice/status")) == rows_of(status)


def test_audit_reports_all_ten_checks_for_a_valid_store(spark, tmp_path):
    report = audit(make_small_store(spark), f"{tmp_path}/failures")
    assert rows_of(report, "failed_rows") == [(0,)] * 10


def test_audit_writes_a_row_once_per_failed_check(spark, tmp_path):
    audit(
        make_small_store(spark, [{}, {"specs_id": 9, "inventory": 0}]),
        f"{tmp_path}/failures",
    )
    failures = spark.read.parquet(f"{tmp_path}/failures")
    actual = failures.selectExpr(
        "check_name", "get_json_object(stored_row, '$.status_id')"
    )
    checks = ["status_hidden", "status_without_spec", "stock_contradiction"]
    assert rows_of(actual) == [(check, "2") for check in checks]


def test_archiving_recovers_from_failure_between_writes_and_is_idempotent(
    spark, tmp_path
):
    status = make_status_frame(
        spark, {}, {}, {}, {}, {"specs_id": 2, "as_of": timestamp_at(days=40)}
    )
    tiers = TieredHistory(spark, str(tmp_path))
    with stopping_at(
        BatchLog, "append", lambda _, df: "snapshot_day" not in df.columns
    ):
        tiers.split(status)
    tiers.split(status)
    tiers.split(tiers.live())
    assert rows_of(tiers.archive(), *status.columns) == rows_of(status)[:2]
    assert rows_of(tiers.live()) == rows_of(status)[2:]
