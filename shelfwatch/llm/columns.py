"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwatch.operators.skew import (
    INPUT_SPLIT,
    SMALL_TABLE_BYTES,
    estimated_bytes,
    join_dimension,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def doc_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def pack_row(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `extra_cols`."""
    return rows.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `pack_row` and append `result_cols`, which replace input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialised table's files are small enough to broadcast it."""
    return estimated_bytes(table) <= SMALL_TABLE_BYTES


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (INPUT_SPLIT,),
) -> DataFrame:
    """Join a materialised table: broadcast it if its files are small, otherwise salt hot keys."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(on), how)
    return join_dimension(rows, table, on, how, spread_by=spread_by)


def apply_text_udf(
    func: Callable[[bytes], object], result_type: str, text: Column
) -> Column:
    """Apply `func` to each text's UTF-8 bytes in Arrow batches, treating null as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or b"") for value in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(text.cast("binary"))
