"""Tests that streaming jobs match batch results across micro-batches, duplicates and restarts."""

import datetime as dt
import os
import time
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwatch.plain_sql import plain_sql
from shelfwatch.sources.tables import stream_table
from shelfwatch.streaming import queries
from shelfwatch.streaming.alerts import BargainAlerts, ChangeAlerts
from shelfwatch.streaming.fetch_patterns import PollingBursts, SilentTargets
from shelfwatch.streaming.figures import BrandPulse, CaptureHealth, FreshestState
from shelfwatch.streaming.price_gaps import PriceGaps
from tests import by_hand
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_capture_frame,
    write_input_file,
    make_observation_frame,
    records,
    rows_of,
)

JOBS = {
    "stream_change_alerts": ChangeAlerts,
    "stream_bargain_alerts": BargainAlerts,
    "stream_freshest_state": FreshestState,
    "stream_brand_pulse": BrandPulse,
    "stream_capture_health": CaptureHealth,
    "stream_polling_bursts": PollingBursts,
    "stream_silent_targets": SilentTargets,
}


def run_stream_with_faults(spark, data_dir, folder, job_class):
    """Stream three files with overlapping rows, failing the job before the second is committed.

    The last file's modification time is a month earlier than the others.
    """
    table = pq.read_table(f"{data_dir}/{job_class.source}.parquet")
    if job_class is ChangeAlerts:
        table = table.sort_by([("run_id", "ascending"), ("obs_id", "ascending")])
    chunk_size = len(table) * 2 // 5

    class FailingJob(job_class):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise SimulatedJobFailure("stopped for the test")

    def process_chunk(chunk_job_class, index):
        slices = table.slice(index * chunk_size, chunk_size), table.slice(
            0, index * chunk_size // 2
        )
        path = write_input_file(folder, job_class.source, pa.concat_tables(slices))
        if index == 2:
            os.utime(path, (time.time() - dt.timedelta(days=30).total_seconds(),) * 2)
        job = chunk_job_class.over(spark, data_dir, f"{folder}/job")
        return job.drain(stream_table(spark, str(folder), job_class.source))

    process_chunk(job_class, 0)
    with pytest.raises(Exception, match="stopped for the test"):
        process_chunk(FailingJob, 1)
    return process_chunk(job_class, 2)


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_matches_reference_sql(spark, awkward_dir, tmp_path, name):
    result = run_stream_with_faults(spark, awkward_dir, tmp_path, JOBS[name])
    assert_matches_sql(result, plain_sql()[name], awkward_dir)


def compute_expected_price_gaps(data_dir):
    offers = defaultdict(lambda: defaultdict(list))
    for row in {
        row.obs_id: row for row in records(data_dir, "sku_observations")
    }.values():
        if row.in_stock and row.current_price > 0:
            join_key = row.currency, *map(
                by_hand.fold, (row.brand, row.name, row.color, row.size)
            )
            offers[join_key][row.platform].append(row)
    return [
        (
            a.obs_id,
            b.obs_id,
            a.item_id,
            b.item_id,
            a.current_price,
            b.current_price,
            min(a, b, key=lambda offer: offer.current_price).platform,
        )
        for offers_by_platform in offers.values()
        for a, b in product(
            offers_by_platform["runway"], offers_by_platform["zozotown"]
        )
        if abs(a.as_of - b.as_of) <= dt.timedelta(hours=6)
        and a.current_price != b.current_price
    ]


def test_price_gaps_match_reference(spark, data_dir):
    gaps = queries.stream_cross_platform_gaps(spark, data_dir)
    assert_same_rows(gaps, compute_expected_price_gaps(data_dir))


def test_price_gaps_match_reference_after_restart(spark, awkward_dir, tmp_path):
    gaps = run_stream_with_faults(spark, awkward_dir, tmp_path, PriceGaps)
    assert gaps.count() > 0
    assert_same_rows(gaps, compute_expected_price_gaps(awkward_dir))


def test_late_offer_is_compared_only_within_its_time_buckets(spark, tmp_path):
    offer_counts = []

    class CountingPriceGaps(PriceGaps):
        def _new_pairs(self, offers, checkpoint):
            offer_counts.append(offers.count())
            return super()._new_pairs(offers, checkpoint)

    job = CountingPriceGaps(spark, str(tmp_path))
    daily_offers = [{"as_of": timestamp_at(days=day)} for day in range(50)]
    competing_offer = {"platform": "zozotown", "current_price": 900.0}
    late_and_new = [
        {"obs_id": 99 + day, "as_of": timestamp_at(days=day), **competing_offer}
        for day in (0, 49)
    ]
    for batch_id, rows in enumerate([daily_offers, late_and_new, []]):
        job.process(job.prepare(make_observation_frame(spark, *rows)), batch_id)
    assert offer_counts == [50, 4, 0]
    assert rows_of(job.result(), "runway_obs_id", "zozotown_obs_id") == [
        (1, 99),
        (50, 148),
    ]


def test_batch_updates_only_its_own_and_newly_overdue_targets(
    spark, tmp_path, monkeypatch
):
    job = SilentTargets(spark, str(tmp_path))
    revised_targets = []
    original_revise = job._notices.revise

    def revise_spy(old, new, version):
        revised_targets.append(
            "".join(target for (target,) in rows_of(old.union(new), "target"))
        )
        original_revise(old, new, version)

    monkeypatch.setattr(job._notices, "revise", revise_spy)
    batches = [{"a": 0, "b": 20, "c": 40}, {"c": 41}, {"c": 60}, {"a": 30}]
    for batch_id, hours in enumerate(batches):
        rows = (
            {"target": target, "as_of": timestamp_at(hours[target]), "html": "x"}
            for target in hours
        )
        job.process(job.prepare(make_capture_frame(spark, *rows)), batch_id)
    assert revised_targets == ["a", "", "b", "a"]
    assert rows_of(job.result()) == [("runway", "b", timestamp_at(20), None)]
