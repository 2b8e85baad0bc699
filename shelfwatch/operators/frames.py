"""Helpers for building DataFrames and column expressions."""

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods over 8 KB, which many nested conditions would generate.
_MAX_NESTED_STEPS = 32


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")


def local_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which is read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def exprs(*sql: str) -> list[Column]:
    """Convert SQL expressions to columns, so that `agg` can be written like `selectExpr`."""
    return [F.expr(expression) for expression in sql]


def global_max(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery that any other DataFrame can use."""
    return df.agg(F.max(column)).scalar()


def step_function(
    column: str, steps: Sequence[tuple[int | dt.datetime, int]], default: int
) -> Column:
    """Return the value of the last step whose start is at most `column`, or `default` if none is.

    `steps` are ascending (start, value) pairs. Binary search takes O(log n) comparisons per row.
    """

    def to_literal(value: int | dt.datetime) -> str:
        return (
            f"TIMESTAMP_NTZ '{value}'"
            if isinstance(value, dt.datetime)
            else f"{value:d}L"
        )

    def build_search(remaining: Sequence[tuple], fallback: int) -> str:
        if not remaining:
            return to_literal(fallback)
        mid = len(remaining) // 2
        start, value = remaining[mid]
        left = build_search(remaining[:mid], fallback)
        right = build_search(remaining[mid + 1 :], value)
        return f"if({column} < {to_literal(start)}, {left}, {right})"

    if len(steps) <= _MAX_NESTED_STEPS:
        return F.expr(build_search(steps, default))
    # Iterative form of the same binary search: each stride halves the candidate range.
    strides, num_candidates = [], len(steps) + 1
    while num_candidates > 1:
        strides.append(str(num_candidates // 2))
        num_candidates -= num_candidates // 2
    starts, values = (", ".join(map(to_literal, elements)) for elements in zip(*steps))
    next_index = (
        f"if({column} < get(array({starts}), _at + _stride - 1), _at, _at + _stride)"
    )
    step_index = (
        f"aggregate(array({', '.join(strides)}), 0, (_at, _stride) -> {next_index})"
    )
    return F.expr(f"get(array({to_literal(default)}, {values}), {step_index})")


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Prefix all column names except those in `exclude`, for the right side of a self-join."""
    excluded = set(exclude)
    return df.toDF(
        *(name if name in excluded else prefix + name for name in df.columns)
    )
