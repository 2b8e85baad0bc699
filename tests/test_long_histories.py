"""Test that longer histories increase task count, not task size, without changing results."""

import pytest

from shelfwatch.analytics.sales import brand_sale_days
from shelfwatch.models.week_ahead import situations
from shelfwatch.operators import skew
from shelfwatch.sources.files import materialize
from tests.support import assert_same_rows, rows_of, make_small_store, stages_of

ROWS_PER_TASK = 1000


@pytest.fixture
def store(spark, without_broadcast):
    """300 SKUs over 60 days, with a price drop every 10 days. SKU 1 is a hot key (101 rows/day)."""
    items = [{"item_id": str(n)} for n in range(300)]
    status_df = spark.range(24_000).selectExpr(
        "id AS status_id",
        "greatest(id % 400 - 99, 1) AS specs_id",
        "1000D AS original_price",
        "1000D - 50 * (id div 4000) AS current_price",
        "pmod(hash(id), 5) AS inventory",
        "inventory > 0 AS in_stock",
        "timestampadd(SECOND, 216 * id, TIMESTAMP_NTZ '2025-01-06') AS as_of",
        "id div 400 AS run_id",
    )
    return make_small_store(spark, specs=items, items=items)._replace(status=status_df)


def assert_same_rows_with_small_tasks(job, store, monkeypatch):
    expected = rows_of(job(store))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    with stages_of(store.status.sparkSession) as stages:
        assert_same_rows(job(store), expected)
    rows_per_task = (stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
    assert expected and max(rows_per_task) <= 2 * ROWS_PER_TASK


def test_brand_sale_days_has_bounded_task_size(store, monkeypatch):
    assert_same_rows_with_small_tasks(brand_sale_days, store, monkeypatch)


def test_week_ahead_features_have_bounded_task_size(store, monkeypatch):
    assert_same_rows_with_small_tasks(situations, store, monkeypatch)


def test_week_ahead_features_do_not_broadcast_catalog(spark):
    small_store = make_small_store(
        spark, status=[{"specs_id": 7}, {"specs_id": 70_000}]
    )
    keys_df = spark.range(1, 60_001).selectExpr(
        "id AS specs_id", "md5(string(id)) AS item_id"
    )
    specs_df = materialize(keys_df.crossJoin(small_store.specs.drop(*keys_df.columns)))
    items_df = materialize(
        keys_df.select("item_id").crossJoin(small_store.items.drop("item_id"))
    )
    with stages_of(spark) as stages:
        features_df = situations(
            small_store._replace(items=items_df, specs=specs_df), hold_out_hours=0
        )
    assert rows_of(features_df, "specs_id", "brand") == [(7, "acme"), (70_000, None)]
    assert sum(stage.resultSize() for stage in stages) < 500_000
