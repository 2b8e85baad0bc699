"""Alert quality checks: late-arriving snapshots, masked changes, delisted and flapping SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.alerts.detection import latest_two
from shelfwatch.functions.snapshots import compared_state, has_changed, pair_columns
from shelfwatch.functions.times import seconds_between
from shelfwatch.operators.frames import exprs, global_max
from shelfwatch.operators.skew import join_dimension
from shelfwatch.operators.timeline import (
    following,
    greatest_before,
    previous,
    total_before,
)
from shelfwatch.schemas import ITEM_KEY, SKU_KEY, SPEC_KEY
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.views import (
    timeline_by_arrival,
    timeline_by_fetch_time,
    latest_snapshots,
    newest,
    sku_catalog,
)


def find_single_snapshot_skus(store: StoreTables) -> DataFrame:
    """Return SKUs with a single snapshot, which have no baseline for change detection."""
    return (
        latest_snapshots(store.status, F.expr("count(*) AS snapshots"))
        .filter("snapshots = 1")
        .join(sku_catalog(store), "specs_id")
        .select(
            "specs_id",
            *SKU_KEY,
            "name",
            "url",
            "current_price",
            "in_stock",
            "as_of",
            "run_id",
            (F.col("run_id") == global_max(store.status, "run_id")).alias(
                "in_latest_run"
            ),
        )
    )


def find_late_snapshots(status: DataFrame) -> DataFrame:
    """Return snapshots that arrived after a newer one, flagging those that look like a change."""
    scanned = timeline_by_arrival(status).scan(
        status.withColumn("new", compared_state()),
        newest_before=greatest_before("as_of"),
        previous=previous("new"),
        next_id=following("status_id"),
    )
    late = scanned.filter("as_of < newest_before").select("*", *pair_columns())
    return late.select(
        "status_id",
        "specs_id",
        "run_id",
        "as_of",
        "newest_before",
        seconds_between("as_of", "newest_before").alias("lag_seconds"),
        F.expr("next_id IS NULL AS is_latest"),
        has_changed().alias("looks_changed"),
    )


def find_masked_changes(status: DataFrame) -> DataFrame:
    """Return changes between runs that were missed because a run captured the new state twice."""
    key = ["specs_id", "run_id"]
    states = status.withColumn("state", compared_state())
    baselines = (
        timeline_by_arrival(status)
        .scan(states, before=previous("state"))
        .groupBy(*key)
        .agg(*exprs("count(*) AS snapshots", "min_by(before, status_id) AS previous"))
        .filter("snapshots > 1")
    )
    unalerted_states = (
        latest_two(states, key)
        .groupBy(*key)
        .agg(
            *exprs(
                "min(state) FILTER (WHERE recency = 2) previous",
                "min_by(state, recency) new",
            )
        )
        .filter("previous IS NOT NULL")
        .select(*key, "new", *pair_columns())
        .filter(~has_changed())
        .select(*key, "new")
    )
    state_pairs = baselines.join(unalerted_states, key).select(
        *key, "snapshots", *pair_columns()
    )
    return state_pairs.filter(has_changed())


def find_delisted_skus(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Return colour and size variants missing from a product page that later runs still fetched."""
    last_seen = (
        latest_snapshots(status, F.expr("max(run_id) AS last_run_id"))
        .join(specs, "specs_id")
        .groupBy(*SPEC_KEY)
        .agg(
            F.expr("max(last_run_id) AS run_id"),
            *newest("as_of", "current_price", "in_stock"),
        )
    )
    # Pack run ids into 64-bit bitmaps to shrink the history before the join.
    item_runs = (
        status.groupBy("specs_id", F.expr("shiftright(run_id, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(run_id & 63))) AS bits"))
        .join(specs, "specs_id")
        .groupBy(*ITEM_KEY, "word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(bits, bit) = 1")
        .selectExpr(
            *ITEM_KEY,
            "word * 64 + bit AS run_id",
            """row_number() OVER (PARTITION BY platform_id, item_id ORDER BY word DESC, bit DESC)
               - 1L AS runs_missed""",
        )
        .filter("runs_missed > 0")
    )
    delisted = join_dimension(
        last_seen,
        item_runs,
        [*ITEM_KEY, "run_id"],
        spread_by=["color", "size"],
        sample_from=specs,
    )
    return delisted.selectExpr(
        *SPEC_KEY,
        "run_id AS last_run_id",
        "runs_missed",
        "as_of AS last_seen",
        "current_price AS last_price",
        "in_stock AS last_in_stock",
    )


def find_flapping_skus(
    status: DataFrame, window_hours: int = 168, min_flips: int = 4
) -> DataFrame:
    """Return SKUs whose availability flipped at least `min_flips` times within `window_hours`.

    The sliding-window count is a running sum of +1 when a flip occurs and -1 when it leaves the
    window, so no task has to buffer a whole window for a hot SKU.
    """
    timeline = timeline_by_fetch_time(status)
    flips = timeline.scan(status, before=previous("in_stock")).filter(
        "before != in_stock"
    )
    # Expiry events have a null status_id, so they sort before flips with the same timestamp.
    events = flips.selectExpr(
        "specs_id",
        f"""stack(2, as_of, status_id, 1, as_of + INTERVAL {window_hours:d} HOURS, NULL, -1)
            AS (as_of, status_id, step)""",
    )
    peaks = (
        timeline.scan(events, active=total_before("step"))
        .filter("step = 1")
        .groupBy("specs_id")
        .agg(
            *exprs(
                "max(active) + 1 AS peak_flips",
                "min_by(as_of, struct(-active, as_of)) AS peak_at",
                "count(*) AS flips",
            )
        )
        .filter(f"peak_flips >= {min_flips:d}")
    )
    return peaks.join(
        status.groupBy("specs_id").agg(F.expr("count(*) AS snapshots")), "specs_id"
    )
