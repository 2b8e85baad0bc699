"""Copy tables into a new store and backfill run ids for legacy history."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs, local_frame, step_function
from shelfwatch.operators.skew import broadcast_if_small
from shelfwatch.schemas import STATUS, column_names
from shelfwatch.sources.tables import StoreTables
from shelfwatch.store.base import STORE_SCHEMAS, Store

_LEGACY_COLUMNS = [name for name in column_names(STATUS) if name != "run_id"]
_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1


class Checksum(NamedTuple):
    """Row count and sum of row hashes, independent of row order and partitioning."""

    size: int
    hashes: int


class CopyCheck(NamedTuple):
    """A source table's checksum and the function that computes the checksum of its copy."""

    expected: Checksum
    read_back: Callable[[DataFrame], Checksum]


class HistorySummary(NamedTuple):
    """A legacy history's run start boundaries, as (status_id, run_id), and its checksum."""

    starts: list[tuple[int, int]]
    checksum: Checksum


def copy_into(store: Store, tables: StoreTables, **checks: CopyCheck) -> StoreTables:
    """Populate the store's empty tables, verify all four against `tables`, and return them.

    The copy is idempotent and can be rerun to resume after an interruption. To reuse a
    precomputed checksum, pass a `CopyCheck` as a keyword argument named after the table.
    """
    store.create()
    written = {}
    for name, df in tables._asdict().items():
        df = df.select(*column_names(STORE_SCHEMAS[name]))
        check = checks.get(name) or CopyCheck(_compute_checksum(df), _compute_checksum)
        if check.expected.size and store.read(name).isEmpty():
            # Rebalance so each run gets a few large files instead of one per input task.
            store.append(
                name, df.hint("rebalance", "run_id") if name == "status" else df
            )
        written[name] = store.read(name)
        if check.read_back(written[name]) != check.expected:
            raise ValueError(f"the store's table {name} differs from its source")
    return StoreTables(**written)


def migrate(store: Store, source: StoreTables, runs: DataFrame) -> DataFrame:
    """Copy `source` into the store with run ids from `assign_runs`; summarize each written run."""
    summary = _summarize_history(source.status, runs)
    backfilled = source._replace(status=assign_runs(source.status, runs, summary))
    check = CopyCheck(
        summary.checksum, partial(_checksum_migrated_history, starts=summary.starts)
    )
    written = copy_into(store, backfilled, status=check)
    run_start_times = broadcast_if_small(runs.select("run_id", "started_at"))
    return (
        written.status.join(run_start_times, "run_id", "left")
        .groupBy("run_id")
        .agg(
            *exprs("count(*) AS snapshots", "count(DISTINCT specs_id) AS skus"),
            *exprs(
                "min(status_id) AS first_status_id", "max(status_id) AS last_status_id"
            ),
            F.expr("count_if(as_of < started_at) AS late_rows"),
        )
    )


def assign_runs(
    status: DataFrame, runs: DataFrame, summary: HistorySummary | None = None
) -> DataFrame:
    """Assign each snapshot the last run started by the running max of `as_of`, in id order.

    Snapshots that predate all runs get the first run. If there are no runs, all get run 0. Pass
    a precomputed `summary` to avoid an extra scan of the history.
    """
    summary = summary or _summarize_history(status, runs)
    return status.withColumn("run_id", step_function("status_id", summary.starts, 0))


def _summarize_history(status: DataFrame, runs: DataFrame) -> HistorySummary:
    """Compute the run start boundaries and the history's checksum in a single pass.

    The latest fetch time never decreases, so a run starts at the minimum id fetched during or
    after it. One small aggregation therefore replaces a running maximum over the sorted history.
    """
    sorted_runs = sorted(runs.select("started_at", "run_id").collect())
    if not sorted_runs:
        return HistorySummary([], _compute_checksum(status.select(*_LEGACY_COLUMNS)))
    run_index = step_function(
        "as_of", [(run.started_at, i) for i, run in enumerate(sorted_runs)], 0
    )
    run_stats = status.groupBy(run_index.alias("number")).agg(
        F.expr("min(status_id) AS first_id"), *_checksum_aggregates(_LEGACY_COLUMNS)
    )
    run_stats_desc = sorted(run_stats.collect(), reverse=True)
    running_min_ids = accumulate((row.first_id for row in run_stats_desc), min)
    starts = [
        (row.first_id, sorted_runs[row.number].run_id)
        for row, min_id in zip(run_stats_desc, running_min_ids)
        if row.first_id == min_id
    ]
    return HistorySummary(starts[::-1], _combine_checksums(run_stats_desc))


def _checksum_migrated_history(
    status: DataFrame, starts: Sequence[tuple[int, int]]
) -> Checksum:
    """Validate `run_id` against `starts` and return the checksum of the remaining columns."""
    range_starts = [(_LEAST_ID, 0), *starts]
    range_ends = [*(first_id for first_id, _ in starts), None]
    run_ranges = local_frame(
        status.sparkSession,
        ((*start, end) for start, end in zip(range_starts, range_ends)),
        "first_id bigint, due_run bigint, next_id bigint",
    )
    # A snapshot with a null id belongs to the last run.
    id_expr = f"coalesce(status_id, {_GREATEST_ID})"
    join_condition = f"run_id = due_run AND {id_expr} >= first_id AND ({id_expr} < next_id) IS NOT FALSE"
    joined = status.join(broadcast_if_small(run_ranges), F.expr(join_condition), "left")
    totals = joined.agg(
        F.expr("count_if(due_run IS NULL) AS strays"),
        *_checksum_aggregates(_LEGACY_COLUMNS),
    ).first()
    if totals.strays:
        raise ValueError("the store's table status differs from its source in the runs")
    return _combine_checksums([totals])


def _compute_checksum(rows: DataFrame) -> Checksum:
    return _combine_checksums(rows.agg(*_checksum_aggregates(rows.columns)).collect())


def _checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the aggregates for a group's partial checksum, to be summed by `_combine_checksums`."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
    return [F.count("*").alias("size"), F.sum(row_hash).alias("hashes")]


def _combine_checksums(partials: Sequence[Row]) -> Checksum:
    return Checksum(
        sum(row.size for row in partials), sum(int(row.hashes or 0) for row in partials)
    )
