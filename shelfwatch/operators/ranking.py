"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col` if given.

    Spark also applies a filter on `row_number` before the shuffle when it is the only window
    function, so each map task shuffles at most `n` rows for a hot key.
    """
    col_name = rank_col or "_rank"
    ranked_df = df.withColumn(
        col_name, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.filter(f"{col_name} <= {n:d}").drop("_rank")
