"""Skew-aware window functions (lag, lead, running aggregates) that split hot keys.

A window partitioned by key puts all of a key's rows into one task. A `Timeline` instead splits
each hot key into contiguous slices at sampled boundaries, and evaluates the window per slice.
Values needed from other slices (the previous row, the running total) come from a one-row summary
of each slice. The rows are shuffled once, as for a plain window, and the result does not depend
on the boundaries. Larger inputs increase the number of tasks and slices rather than their size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import (
    SAMPLES_PER_BUCKET,
    fits_one_task,
    sample_for_partitioning,
    task_count,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Scan(NamedTuple):
    """A window computation over preceding or following rows, excluding the current row.

    The string fields are SQL templates: `window` runs over the rows of a slice and over the slices
    of a key, `summary` aggregates a slice to one value, and `merge` combines both window results.
    """

    value: Column
    window: str
    summary: str
    merge: str


def _make_scan_factory(
    window: str, summary: str, merge: str
) -> Callable[[Column | str], Scan]:
    def make_scan(value: Column | str) -> Scan:
        return Scan(
            F.expr(value) if isinstance(value, str) else value, window, summary, merge
        )

    return make_scan


def _make_offset_scan(
    offset_func: str, summary_func: str
) -> Callable[[Column | str], Scan]:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return _make_scan_factory(
        f"{offset_func}(struct({{value}} AS value)) OVER ({{forward}})",
        f"{summary_func}({{value}}, {{position}})",
        "coalesce({near}, {far}).value",
    )


def _make_cumulative_scan(
    agg_func: str, direction: str, merge: str
) -> Callable[[Column | str], Scan]:
    agg_expr = f"{agg_func}({{value}})"
    return _make_scan_factory(
        f"{agg_expr} OVER ({{{direction}}} {_PRECEDING_ROWS_FRAME})", agg_expr, merge
    )


# Each takes a column or a SQL expression. For an empty window, totals are 0 and the rest are null.
previous = _make_offset_scan("lag", "max_by")
following = _make_offset_scan("lead", "min_by")
least_before = _make_cumulative_scan("min", "forward", "least({near}, {far})")
least_after = _make_cumulative_scan("min", "backward", "least({near}, {far})")
greatest_before = _make_cumulative_scan("max", "forward", "greatest({near}, {far})")
greatest_after = _make_cumulative_scan("max", "backward", "greatest({near}, {far})")
total_before = _make_cumulative_scan(
    "sum", "forward", "coalesce({near}, 0) + coalesce({far}, 0)"
)
total_after = _make_cumulative_scan(
    "sum", "backward", "coalesce({near}, 0) + coalesce({far}, 0)"
)


class Timeline:
    """A per-key row ordering, with the boundaries at which hot keys are split.

    The constructor reads the `key` and `order` columns of `sample_from`. The timeline can then
    scan any DataFrame with those columns, such as a filtered or enriched version of the same rows.
    """

    def __init__(
        self, sample_from: DataFrame, key: Sequence[str], order: Sequence[str]
    ):
        self._key, self._order = list(key), list(order)
        self._position = f"struct({', '.join(order)})"
        self._most_cuts, self._tasks = 0, None
        if fits_one_task(sample_from):
            return
        row_count = sample_from.count()
        self._tasks = task_count(sample_from.sparkSession, row_count)
        sample_df = sample_for_partitioning(sample_from.select(*key, *order), row_count)
        row_number_expr = (
            f"row_number() OVER ({_build_window_specs(key, order)['forward']})"
        )
        boundaries_df = (
            sample_df.withColumn("_nth", F.expr(row_number_expr))
            .filter(f"_nth % {SAMPLES_PER_BUCKET} = 0")
            .groupBy(*key)
            .agg(F.expr(f"sort_array(collect_list({self._position})) AS _cuts"))
        )
        # At most one boundary per bucket. Collect them now so that retries use the same slices.
        boundaries_table = boundaries_df.toArrow()
        self._cuts = sample_from.sparkSession.createDataFrame(
            boundaries_table, boundaries_df.schema
        )
        self._most_cuts = (
            pc.max(pc.list_value_length(boundaries_table["_cuts"])).as_py() or 0
        )

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice. Grouping scan output by them adds no shuffle."""
        return (
            [*self._key, "_slice", "_is_split"] if self._most_cuts else list(self._key)
        )

    def dealt(self, rows: DataFrame, *key: str) -> DataFrame:
        """Repartition by `key` before a join, window or aggregation if more tasks are needed.

        The data must not be skewed on `key`.
        """
        return rows.repartition(self._tasks, *key) if self._tasks else rows

    def by_slice(self, rows: DataFrame, *extra_cols: Column | str) -> GroupedData:
        """Group rows by slice and `extra_cols`, so that no task sorts all rows of a hot key."""
        return self.dealt(self._sliced(rows), *self.slice_key).groupBy(
            *self.slice_key, *extra_cols
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan.

        The result includes helper columns that let a subsequent scan reuse its shuffle. Select the
        columns you need before changing the key or order of its rows.
        """
        is_shuffled = "_slice" in rows.columns
        rows = self._sliced(rows)
        base_cols = rows.columns
        rows = rows.withColumns(
            {f"_{name}": scan.value for name, scan in scans.items()}
        )
        # Partitioning by `_is_split` lets the summaries of a subsequent scan read only hot keys.
        within_slice = _build_window_specs(
            [*self._key, "_slice", "_is_split"], self._order
        )
        across_slices = _build_window_specs(self._key, ["_slice"])
        local_exprs = []
        summary_exprs = []
        cross_slice_exprs = []
        merge_exprs = []
        for name, scan in scans.items():
            aliases = {
                "value": f"_{name}",
                "near": f"_near_{name}",
                "far": f"_far_{name}",
            }
            local_exprs.append(
                f"{scan.window} AS {{near}}".format(**aliases, **within_slice)
            )
            summary_exprs.append(
                f"{scan.summary} AS _{name}".format(**aliases, position=self._position)
            )
            cross_slice_exprs.append(
                f"{scan.window} AS {{far}}".format(**aliases, **across_slices)
            )
            merge_exprs.append(f"{scan.merge} AS {name}".format(**aliases))
        # One row per slice of a hot key, so at most two rows per boundary.
        cross_slice_df = (
            rows.filter("_is_split")
            .groupBy(*self._key, "_slice")
            .agg(*exprs(*summary_exprs))
            .selectExpr(*self._key, "_slice", *cross_slice_exprs)
        )
        if not self._most_cuts:
            cross_slice_df = cross_slice_df.limit(0)
        if not is_shuffled:
            rows = self.dealt(rows, *self.slice_key)
        return (
            rows.selectExpr(*base_cols, *local_exprs)
            .join(F.broadcast(cross_slice_df), [*self._key, "_slice"], "left")
            .selectExpr(*base_cols, *merge_exprs)
        )

    def shuffled(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice so that chained scans and their summaries reuse one shuffle.

        Otherwise each summary recomputes the input. This blocks column pruning and predicate
        pushdown, so select what the scans need first.
        """
        sliced_df = self._sliced(rows)
        if not self._most_cuts:
            return self.dealt(sliced_df, *self.slice_key)
        # Spark reuses an exchange only if its consumers need the same rows and columns. This
        # predicate is always true, references every column, and blocks pushdown of other filters.
        pushdown_barrier = "spark_partition_id() >= 0 OR hash(*) = 0"
        partition_args = [self._tasks] if self._tasks else []
        return sliced_df.repartition(*partition_args, *self.slice_key).filter(
            pushdown_barrier
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        indexed_df = self.scan(rows, **{name: total_before("1")})
        return indexed_df.withColumn(name, F.expr(f"{name} + 1"))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the count of the key's boundaries at or before the row, by binary search."""
        if "_slice" in rows.columns:
            return rows
        if not self._most_cuts:
            return rows.selectExpr("*", "false AS _is_split", "0 AS _slice")
        rows = rows.join(F.broadcast(self._cuts), self._key, "left").selectExpr(
            "*", "_cuts IS NOT NULL AS _is_split", "0 AS _slice"
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            reached_boundary = f"get(_cuts, _slice + {step - 1}) <= {self._position}"
            rows = rows.withColumn(
                "_slice", F.expr(f"_slice + if({reached_boundary}, {step}, 0)")
            )
        return rows.drop("_cuts")


def _build_window_specs(key: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    partition_clause = f"PARTITION BY {', '.join(key)}"
    return {
        "forward": f"{partition_clause} ORDER BY {', '.join(order)}",
        "backward": f"{partition_clause} ORDER BY {', '.join(f'{name} DESC' for name in order)}",
    }
