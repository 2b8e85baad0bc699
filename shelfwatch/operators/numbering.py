"""Assign consecutive row numbers without a global window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs, local_frame
from shelfwatch.operators.skew import fits_one_task
from shelfwatch.sources.files import Materializer, materialize


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    after: int = 0,
    keep: Materializer = materialize,
) -> NumberedRows:
    """Number the rows `after + 1`, `after + 2`, ... by `order`, which must have no ties.

    The rows are range-partitioned, sorted and materialized once, with IDs that are consecutive
    within each partition. Adding a per-partition offset then makes them globally consecutive.
    """
    if fits_one_task(rows):
        row_number_expr = f"monotonically_increasing_id() + {after + 1}L AS {name}"
        sorted_df = rows.coalesce(1).sortWithinPartitions(*order)
        numbered_df = keep(sorted_df.selectExpr(row_number_expr, *rows.columns))
        return NumberedRows(numbered_df, numbered_df.coalesce(1).count())
    partitioned_df = keep(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_part")
        .agg(*exprs("min(_row) AS first_row", "count(*) AS size"))
        .collect()
    )
    start_ids = list(
        accumulate((stats.size for stats in partition_stats), initial=after + 1)
    )
    offsets_df = local_frame(
        rows.sparkSession,
        (
            (stats["_part"], start_id - stats.first_row)
            for start_id, stats in zip(start_ids, partition_stats)
        ),
        "_part int, _shift bigint",
    )
    numbered_df = partitioned_df.join(F.broadcast(offsets_df), "_part")
    return NumberedRows(
        numbered_df.selectExpr(f"_row + _shift AS {name}", *rows.columns),
        start_ids[-1] - start_ids[0],
    )
