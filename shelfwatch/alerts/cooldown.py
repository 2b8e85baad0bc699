"""Rate-limit alerts to at most one per SKU per cooldown period.

Whether a change is sent depends on the last one sent, which makes the rule sequential. The
first changes of each SKU are scanned in one bounded array. Any remaining changes are resolved
by pointer doubling, with a number of joins logarithmic in the SKU's sent alert count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.alerts.detection import all_changes
from shelfwatch.functions.times import hours
from shelfwatch.operators.frames import union_all
from shelfwatch.operators.skew import join_dimension
from shelfwatch.operators.timeline import (
    Timeline,
    greatest_before,
    least_after,
    total_before,
)
from shelfwatch.sources.files import materialize
from shelfwatch.store.views import timeline_by_arrival

_CHANGE_KEY = ["specs_id", "change_no"]


def apply_cooldown(
    status: DataFrame, cooldown_hours: int = 48, walked: int = 50_000
) -> DataFrame:
    """Return the changes to send, with `held_back` counting those suppressed after each one.

    `walked` limits how many changes per SKU are scanned in one array. It does not affect results.
    """
    timeline = timeline_by_arrival(status)
    changes = materialize(
        timeline.scan(
            all_changes(status, timeline),
            change_no=total_before("1"),
            newest_before=greatest_before("as_of"),
        ).select(*_CHANGE_KEY, "status_id", "as_of", "newest_before")
    )
    # Only a change newer than all earlier arrivals can be sent, so candidate timestamps increase.
    candidates = changes.filter("newest_before IS NULL OR as_of > newest_before").drop(
        "newest_before"
    )
    cooldown = hours(cooldown_hours)
    sent = _scan_cooldown(candidates.filter(f"change_no < {walked:d}"), cooldown)
    remaining = candidates.filter(f"change_no >= {walked:d}")
    if not remaining.isEmpty():
        sent = sent.unionByName(_resolve_remaining_alerts(sent, remaining, cooldown))
    change_counts = changes.groupBy("specs_id").agg(F.expr("count(*) AS changes"))
    # Each SKU's window partition holds at most one row per cooldown period.
    next_sent = "lead(change_no) OVER (PARTITION BY specs_id ORDER BY change_no)"
    return sent.join(change_counts, "specs_id").selectExpr(
        "status_id",
        "specs_id",
        "as_of",
        f"nvl({next_sent}, changes) - change_no - 1 AS held_back",
    )


def _scan_cooldown(candidates: DataFrame, cooldown: Column) -> DataFrame:
    def append_if_due(acc: Column, change: Column) -> Column:
        is_due = change["as_of"] >= F.element_at(acc, -1)["as_of"] + cooldown
        return F.when(is_due, F.concat(acc, F.array(change))).otherwise(acc)

    sorted_changes = F.expr(
        "sort_array(collect_list(struct(change_no, status_id, as_of))) AS changes"
    )
    tail = F.expr("slice(changes, 2, size(changes))")
    head = F.slice("changes", 1, 1)
    return (
        candidates.groupBy("specs_id")
        .agg(sorted_changes)
        .select("specs_id", F.inline(F.aggregate(tail, head, append_if_due)))
    )


def _resolve_remaining_alerts(
    sent: DataFrame, remaining: DataFrame, cooldown: Column
) -> DataFrame:
    """Return the rows of `remaining` to send, resuming from each SKU's last row in `sent`."""
    last_sent = materialize(
        sent.join(remaining.select("specs_id").distinct(), "specs_id")
        .groupBy("specs_id")
        .agg(F.expr("max(change_no) AS change_no"), F.expr("max(as_of) AS as_of"))
    )
    # Forward as-of lookup: find the first candidate at or after the end of each change's cooldown.
    # Probe rows have a null change_no, so they sort before candidates with the same timestamp.
    probes = union_all([last_sent, remaining]).select(
        "specs_id",
        F.expr("change_no AS origin"),
        (F.col("as_of") + cooldown).alias("as_of"),
    )
    events = union_all([probes, remaining])
    pointers = materialize(
        Timeline(events, ["specs_id"], ["as_of", "change_no"])
        .scan(events, landing=least_after("change_no"))
        .filter("origin IS NOT NULL AND landing IS NOT NULL")
        .selectExpr("specs_id", "origin AS change_no", "landing")
    )
    reachable = last_sent.select(*_CHANGE_KEY)
    while not pointers.isEmpty():
        successors = reachable.join(pointers, _CHANGE_KEY).selectExpr(
            "specs_id", "landing AS change_no"
        )
        reachable = materialize(reachable.unionByName(successors))
        first_hops = pointers.selectExpr(
            "specs_id", "change_no AS origin", "landing AS change_no"
        )
        doubled = join_dimension(
            first_hops, pointers, _CHANGE_KEY, spread_by=["origin"]
        )
        pointers = materialize(
            doubled.selectExpr("specs_id", "origin AS change_no", "landing")
        )
    return remaining.join(reachable, _CHANGE_KEY, "semi")
