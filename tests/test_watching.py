"""Tests for monitor fetch lists, polling rate estimation and co-watch affinity at scale."""

import math
import random
from itertools import combinations

import pytest

from shelfwatch import schemas
from shelfwatch.operators.frames import local_frame
from shelfwatch.plans.monitor import Monitor
from shelfwatch.store.folder import FolderStore
from shelfwatch.watching import affinity
from shelfwatch.watching.fetch_plan import (
    resolve_fetch_urls,
    estimate_polling_intervals,
    build_run_fetch_list,
)
from tests.sample_pages import runway_page, zozotown_page
from tests.support import (
    timestamp_at,
    make_capture_frame,
    rows_of,
    make_small_store,
    make_status_frame,
)

WATCHLISTS = [
    (1, 1, "zozotown", ["https://b.example", "HTTPS://B.example:443/", "nowhere"]),
    (2, 2, "runway", [" 007", "  ", None, "007", "1"]),
]


def test_monitor_accepts_all_pages_fetched_from_watchlists(spark, tmp_path):
    watchlists = local_frame(spark, WATCHLISTS, schemas.WATCH_LISTS)
    runs = local_frame(spark, [(100, timestamp_at(), "all")], schemas.RUNS)
    fetch_list = build_run_fetch_list(watchlists, runs, make_status_frame(spark))
    assert rows_of(fetch_list, "target", "fetch_no", "problem") == [
        ("  ", None, "blank"),
        (" 007", 1, None),
        ("007", 1, None),
        ("1", 2, None),
        ("HTTPS://B.example:443/", 3, None),
        ("https://b.example", 3, None),
        ("nowhere", None, "invalid"),
    ]
    fetch_urls = rows_of(resolve_fetch_urls(watchlists), "platform", "target", "url")
    assert fetch_urls == rows_of(
        fetch_list.filter("problem IS NULL"), "platform", "target", "url"
    )

    colors = [("Red", [("M", "残り1点")])]
    pages = {"runway": runway_page(colors), "zozotown": zozotown_page(colors)}
    captures = (
        {"platform": p, "target": target, "html": pages[p]}
        for p, target, _ in fetch_urls
    )
    monitor = Monitor(FolderStore(spark, f"{tmp_path}/store"), str(tmp_path))
    assert (
        monitor.catch_up(watchlists, make_capture_frame(spark, *captures), runs)
        .first()
        .pages_loaded
        == 5
    )


def test_polling_estimates_simulated_rates_and_uses_prior_for_new_item(spark):
    rng, status = random.Random(0), [{"specs_id": 5}]
    simulation_params = {1: (0.2, 48), 2: (1, 24), 3: (6, 3), 4: (24, 1)}
    for specs_id, (daily_rate, base_gap_hours) in simulation_params.items():
        hour = price = 0.0
        for _ in range(600):
            gap = base_gap_hours * rng.uniform(0.2, 2)
            hour = hour + gap
            price = price + (rng.random() > math.exp(-daily_rate * gap / 24))
            status.append(
                {
                    "specs_id": specs_id,
                    "as_of": timestamp_at(hour),
                    "current_price": price,
                }
            )
    store = make_small_store(
        spark, status, specs=[{"item_id": str(n)} for n in range(1, 6)]
    )
    *known_items, new_item = (
        estimate_polling_intervals(store.specs, store.status)
        .orderBy("item_id")
        .collect()
    )
    assert [item.changes_per_day for item in known_items] == pytest.approx(
        [0.2, 1, 6, 24], rel=0.15
    )
    assert (new_item.fetches, new_item.changes) == (1, 0)
    assert (
        known_items[1].interval_hours
        < new_item.interval_hours
        < known_items[0].interval_hours
    )


def test_affinity_join_size_does_not_grow_with_watchlist_length(spark, monkeypatch):
    original_fn, row_counts = affinity._meetings, []

    def counting_spy(*args):
        row_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(affinity, "_meetings", counting_spy)
    watched_targets = spark.range(201 * 400).selectExpr(
        "id % 201 AS watcher_id",
        "'shop' AS platform",
        "concat(id % 67, '-', id div 201) AS target",
    )
    nearest = affinity.nearest_targets(watched_targets)
    assert rows_of(nearest.groupBy("both_watchers").count()) == [(3, 67 * 400 * 5)]
    assert sum(row_counts) <= 201


def test_cooccurrence_counts_are_exact_for_mixed_length_watchlists(spark):
    rng = random.Random(0)
    watchlists = [
        sorted(rng.sample(range(100, 170), rng.randint(2, 20))) for _ in range(150)
    ]
    pair_counts = {}
    for a, b in (pair for targets in watchlists for pair in combinations(targets, 2)):
        pair_counts[a, b] = pair_counts[b, a] = pair_counts.get((a, b), 0) + 1
    expected = []
    for target in range(100, 170):
        top_k = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == target and n >= 3
        )[:5]
        expected += [
            (str(target), rank, str(b), -n) for rank, (n, b) in enumerate(top_k, 1)
        ]
    rows = [
        (n, "runway", str(target))
        for n, targets in enumerate(watchlists)
        for target in targets
    ]
    watched_targets = local_frame(
        spark, rows, "watcher_id bigint, platform string, target string"
    )
    nearest = affinity.nearest_targets(watched_targets, long_list=8)
    assert (
        rows_of(nearest, "target", "neighbour_rank", "other_target", "both_watchers")
        == expected
    )
