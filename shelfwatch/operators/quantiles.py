"""Exact quantiles for groups of any size.

Spark's built-in `median` and `percentile` hold all values of a group in one task. This module
counts each distinct value first, then computes cumulative counts with a `Timeline`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs
from shelfwatch.operators.timeline import Timeline, total_after, total_before
from shelfwatch.sources.files import materialize


def compute_weighted_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value_expr: str,
    weight_expr: str = "1",
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the `total` weight, `low`, `high`, `median` and each named quantile per key.

    `value_expr` and `weight_expr` are SQL expressions; the weight is the row's frequency. The
    median is the mean of the two middle values. Quantile q is the smallest value whose
    cumulative weight is at least q times the total weight.
    """
    value_counts_df = materialize(
        df.groupBy(*key, F.expr(f"{value_expr} AS value")).agg(
            F.expr(f"sum({weight_expr}) AS weight")
        )
    )
    cumulative_df = (
        Timeline(value_counts_df, key, ["value"])
        .scan(
            value_counts_df, below=total_before("weight"), above=total_after("weight")
        )
        .withColumn("total", F.expr("below + weight + above"))
    )

    def value_at_rank(rank: str) -> str:
        return f"min(value) FILTER (WHERE below + weight >= {rank})"

    return cumulative_df.groupBy(*key).agg(
        *exprs(
            "sum(weight) AS total",
            "min(value) AS low",
            "max(value) AS high",
            f"({value_at_rank('(total + 1) div 2')} + {value_at_rank('total div 2 + 1')}) / 2 AS median",
            *(
                f"{value_at_rank(f'total * {q}')} AS {name}"
                for name, q in (quantiles or {}).items()
            ),
        )
    )
