"""Merge overlapping or nearby time spans, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import exprs


def merge_spans(
    spans_df: DataFrame,
    key: Sequence[str],
    gap_minutes: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans (`started_at`, `ended_at`) that are at most `gap_minutes` apart.

    The `sum_cols` columns are summed. Spans that start in the same `gap_minutes` tumbling window
    always merge, so they are pre-aggregated, which limits each key to one row per window.
    """
    agg_exprs = exprs(
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        *(f"sum({name}) AS {name}" for name in sum_cols),
    )
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.groupBy(*key, F.window("started_at", f"{gap_minutes:d} minutes"))
        .agg(*agg_exprs)
        .withColumn(
            "opens",
            F.expr(f"started_at > {prev_max_end} + INTERVAL {gap_minutes:d} MINUTES"),
        )
        .withColumn("span_no", F.expr(f"count_if(opens) OVER ({window_spec})"))
        .groupBy(*key, "span_no")
        .agg(*agg_exprs)
        .drop("span_no")
    )
