"""Tests for the alert rule, digests and cooldown."""

import pytest

from shelfwatch.alerts import queries
from shelfwatch.alerts.cooldown import apply_cooldown
from shelfwatch.plain_sql import plain_sql
from shelfwatch.schemas import WATCH_LISTS
from shelfwatch.sources.tables import read_table
from tests import by_hand
from tests.support import assert_matches_sql, timestamp_at, make_small_store


def history(field, *values):
    return [{field: value} for value in values]


ALERT_CASES = {
    "price drop": history("current_price", 1000.0, 800.0),
    "price rise": history("current_price", 800.0, 1000.0),
    "one yen down at the edge of the tolerance": history(
        "current_price", 100000.0, 99999.0
    ),
    "count disappears": history("inventory", 10, None),
    "count appears": history("inventory", None, 3),
    "count spans the whole range": history("inventory", -(2**31), 2**31 - 1),
    "sells out": history("in_stock", True, False),
    "comes back": history("in_stock", False, True),
    "late row is still the newest": [
        {},
        {},
        {"current_price": 1.0, "as_of": timestamp_at(-99)},
    ],
}
NO_ALERT_CASES = {
    "first sighting": [{}],
    "nothing changes": history("inventory", 10, 10),
    "no count either time": history("inventory", None, None),
    "one yen up at the edge of the tolerance": history(
        "current_price", 99999.0, 100000.0
    ),
    "list price only": history("original_price", 1000.0, 2000.0),
    "older change": history("current_price", 1000.0, 800.0, 800.0),
}


def extract_table_cells(html_body):
    (table,) = by_hand.parse(html_body).every("table")
    return [[cell.text for cell in row.direct()] for row in table.every("tr")]


def make_store_with_alerts(spark, count, name="Coat"):
    snapshots = [
        {"specs_id": specs_id, "run_id": run_id, "current_price": 1000.0 / run_id}
        for run_id in (1, 2)
        for specs_id in range(1, count + 1)
    ]
    return make_small_store(
        spark, snapshots, history("size", *map(str, range(count))), [{"name": name}]
    )


def test_cooldown_matches_reference_sql_when_changes_exceed_array_limit(
    spark, data_dir
):
    alerts_df = apply_cooldown(read_table(spark, data_dir, "sku_status"), walked=3)
    assert_matches_sql(alerts_df, plain_sql()["alert_cooldown"], data_dir)
