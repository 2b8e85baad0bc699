"""Test that the generic operators match reference implementations and handle key skew."""

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import timeline as scans
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.frames import local_frame
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.quantiles import compute_weighted_quantiles
from shelfwatch.operators.skew import block_join, join_dimension
from shelfwatch.operators.spans import merge_spans
from shelfwatch.operators.timeline import Timeline
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    timestamp_at,
    rows_of,
    settings,
)

MANY_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def events(spark):
    """Hot key 0 has a third of the rows, mostly tied on time; some keys and values are null."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 20 != 1 THEN pmod(hash(id), 500) END AS key",
        "if(id % 4 = 0, pmod(hash(id, 1), 50), 7) AS time",
        "if(id % 7 = 0, NULL, pmod(hash(id, 2), 1000)) AS value",
    )


def largest_task_share(df):
    tagged_df = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("all_columns")
    )
    partition_stats_df = tagged_df.groupBy("task").agg(
        F.count("*"), F.max("all_columns")
    )
    partition_sizes = [row[1] for row in partition_stats_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_timeline_scans_match_native_window_functions(events):
    window_prefix = "OVER (PARTITION BY key ORDER BY time, id"
    preceding_window = (
        f"{window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    following_window = (
        f"{window_prefix} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    )
    reference_exprs = {
        "previous": f"lag(value) {window_prefix})",
        "following": f"lead(value) {window_prefix})",
        "least_before": f"min(value) {preceding_window}",
        "least_after": f"min(value) {following_window}",
        "greatest_before": f"max(value) {preceding_window}",
        "greatest_after": f"max(value) {following_window}",
        "total_before": f"coalesce(sum(value) {preceding_window}, 0)",
        "total_after": f"coalesce(sum(value) {following_window}, 0)",
    }
    timeline = Timeline(events, ["key"], ["time", "id"])
    actual_df = timeline.scan(
        events, **{name: getattr(scans, name)("value") for name in reference_exprs}
    )
    assert rows_of(actual_df, "id", *reference_exprs) == rows_of(
        events.selectExpr("id", *reference_exprs.values())
    )


def test_timeline_propagates_values_across_empty_slices(events):
    sparse_df = events.filter("id % 997 < 3")
    numbered_df = Timeline(events, ["key"], ["id"]).numbered(sparse_df, "number")
    expected_df = sparse_df.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert rows_of(numbered_df, "id", "number") == rows_of(expected_df)


def test_scans_of_shuffled_rows_read_input_once(spark, events, without_broadcast):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    timeline = Timeline(events, ["key"], ["id"])
    shuffled_df = timeline.shuffled(events.mapInArrow(count_rows, events.schema))
    increases_df = timeline.scan(shuffled_df, before=scans.previous("value")).filter(
        "value > before"
    )
    window_sql = "OVER (PARTITION BY key ORDER BY id)"
    reference_df = events.selectExpr("*", f"lag(value) {window_sql} AS before").filter(
        "value > before"
    )
    expected = rows_of(reference_df.selectExpr("id", f"row_number() {window_sql}"))
    assert (
        rows_of(timeline.numbered(increases_df, "number"), "id", "number") == expected
    )
    assert rows_read.value == events.count()


def test_timeline_distributes_hot_key_across_partitions(spark, events):
    with settings(spark, MANY_PARTITIONS_CONF):
        timeline = Timeline(events, ["key"], ["time", "id"])
        assert (
            largest_task_share(timeline.scan(events, before=scans.previous("value")))
            < 0.15
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_dimension_matches_native_join(spark, events, without_broadcast, how):
    dimension_df = spark.range(400).selectExpr("int(id % 300) AS key", "id AS label")
    joined_df = join_dimension(events, dimension_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, events.join(dimension_df, "key", how).collect())


def test_join_dimension_distributes_hot_key_with_aggregated_dimension(spark, events):
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = join_dimension(
            events, events.groupBy("key").count(), ["key"], "left", spread_by=["id"]
        )
        assert largest_task_share(joined_df) < 0.15


def test_block_join_distributes_hot_key_output(spark, events):
    right_df = events.filter("id < 30").selectExpr("key", "id AS other_id")
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = block_join(events, right_df, ["key"], block_rows=20)
        assert largest_task_share(joined_df) < 0.15
        assert_same_rows(joined_df, events.join(right_df, "key").collect())


def test_row_numbers_are_contiguous_across_partitions(spark, events):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df, row_count = number_rows(
            events, ["time", "id"], "number", after=2**40
        )
    expected = [
        (n, *row) for n, row in enumerate(rows_of(events, "time", "id"), 2**40 + 1)
    ]
    assert (row_count, rows_of(numbered_df, "number", "time", "id")) == (6000, expected)
    assert number_rows(events.limit(0), ["id"], "number").size == 0


def test_weighted_quantiles_are_exact(events):
    input_df = events.filter("key < 9 AND value IS NOT NULL")
    values_by_key = {}
    for key, value, weight in rows_of(
        input_df.selectExpr("key", "value", "1 + id % 2")
    ):
        values_by_key.setdefault(key, []).extend([value] * weight)
    expected = [
        (
            key,
            len(values),
            values[0],
            values[-1],
            statistics.median(values),
            values[-(len(values) // 4) - 1],
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        compute_weighted_quantiles(
            input_df, ["key"], "value", "1 + id % 2", {"p75": 0.75}
        ),
        expected,
    )


def test_connected_components_handles_chain_star_and_self_loop(
    spark, without_broadcast
):
    chain_nodes = random.Random(0).sample(range(200), 200)
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = local_frame(
        spark,
        [*pairwise(chain_nodes), *star_edges, *star_edges, (5000, 5000)],
        "a int, b int",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert rows_of(components_df.drop("component")) == [(0, 200), (1000, 200)]


def test_merge_spans_gap_threshold_is_inclusive(spark):
    timestamps = [timestamp_at(1), timestamp_at(5.5), timestamp_at(6, microseconds=1)]
    spans_df = local_frame(
        spark,
        [
            ("a", timestamp_at(0), timestamp_at(5), 10),
            *(("a", ts, ts, 1) for ts in timestamps),
        ],
        "key string, started_at timestamp_ntz, ended_at timestamp_ntz, size int",
    )
    assert rows_of(merge_spans(spans_df, ["key"], 30, ["size"])) == [
        ("a", timestamp_at(0), timestamp_at(5.5), 12),
        ("a", timestamps[2], timestamps[2], 1),
    ]
