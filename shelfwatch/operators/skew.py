"""Skew-aware joins that keep partitions balanced in the presence of hot keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.files import Materializer, materialize

# Skew is measured in equal-sized logical buckets, a few per shuffle partition. A key is hot if it
# fills a bucket. MAX_BUCKETS bounds all hot-key metadata that is collected or broadcast.
BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 1 << 16
SAMPLES_PER_BUCKET = 16

# Use in `spread_by` when rows may be exact duplicates, which no column can distinguish.
INPUT_SPLIT = "spark_partition_id()"

SMALL_TABLE_BYTES = 8 << 20
SINGLE_TASK_MAX_BYTES = 1 << 20
# A task needs a few hundred MB to sort and aggregate this many narrow rows, such as snapshots.
ROWS_PER_TASK = 500_000


def partition_count(spark: SparkSession) -> int:
    """Return the number of partitions for a shuffle stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, size: int) -> int | None:
    """Return the number of tasks needed for `size` rows, or None if Spark's defaults suffice."""
    required_tasks = -(-size // ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(required_tasks, partition_count(spark))


def sample_for_partitioning(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Sample about `SAMPLES_PER_BUCKET` rows per bucket. Affects partitioning, never results."""
    spark = rows.sparkSession
    size = rows.count() if size is None else size
    num_partitions = task_count(spark, size) or partition_count(spark)
    sample_size = (
        min(BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS) * SAMPLES_PER_BUCKET
    )
    return rows.sample(fraction=sample_size / max(size, sample_size), seed=0)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its files and query plan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table, such as shops or runs, if its estimated size is small enough."""
    return F.broadcast(df) if estimated_bytes(df) <= SMALL_TABLE_BYTES else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is too small to benefit from sampling and shuffling."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and _scanned_bytes(rows) <= min(
        threshold, SINGLE_TASK_MAX_BYTES
    )


def to_single_partition(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input `fits_one_task`, so aggregations avoid a shuffle."""
    return rows.coalesce(1) if fits_one_task(rows) else rows


def hint_shuffle_unless_tiny(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the catalogue, unless it is tiny.

    Spark decides whether to broadcast from the compressed file size, which for sorted keys greatly
    underestimates the data the driver has to collect.
    """
    return df if fits_one_task(df) else df.hint("merge")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split, before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = rows.sparkSession._jconf.filesOpenCostInBytes()
    return (
        rows.repartition(num_cores)
        if _scanned_bytes(rows) < num_cores * min_split_bytes
        else rows
    )


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join a skewed fact table to a dimension with few rows per key (inner, left, semi or anti).

    A dimension below the session's broadcast threshold uses a plain join. Otherwise fact rows
    with hot keys are salted by a hash of `spread_by`, and only the dimension rows for those
    keys are replicated. Hot keys are detected in `sample_from`, which defaults to `fact_df`; if
    that is expensive to compute, pass a cheaper DataFrame with some or all of the join keys.
    If `may_broadcast` is False, both sides are shuffled regardless of their estimated size.
    """
    if not may_broadcast:
        fact_df = fact_df.hint("merge")
    elif is_broadcastable(dim_df):
        return fact_df.join(dim_df, list(on), how)
    sample_source_df = fact_df if sample_from is None else sample_from
    salt_count = salt_count_expr(
        sample_source_df, [name for name in on if name in sample_source_df.columns]
    )
    if salt_count is None:
        return fact_df.join(dim_df, list(on), how)
    salted_df = fact_df.withColumn(
        "_salt", F.expr(f"pmod(hash({', '.join(spread_by)}), {salt_count})")
    )
    replicated_df = dim_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count} - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def split_large_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    block_rows: int,
    keep: Materializer = materialize,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and a join key that limits `left` to about `block_rows` rows per key.

    The distinct left rows of a large key are hashed into blocks, and its right rows are replicated
    to each block. `_block` is appended to the join key only if there are large keys.
    """
    block_count = F.expr(f"int(ceil(count(*) / {block_rows:d})) AS _blocks")
    large_keys_df = keep(left.groupBy(*on).agg(block_count).filter("_blocks > 1"))
    if large_keys_df.isEmpty():
        return left, right, list(on)

    def assign_blocks(rows: DataFrame, block_expr: str) -> DataFrame:
        joined_df = join_dimension(
            rows, large_keys_df, on, "left", spread_by=rows.columns
        ).fillna(1, "_blocks")
        return joined_df.withColumn("_block", F.expr(block_expr)).drop("_blocks")

    salted_df = assign_blocks(left, f"pmod(hash({', '.join(left.columns)}), _blocks)")
    return (
        salted_df,
        assign_blocks(right, "explode(sequence(0, _blocks - 1))"),
        [*on, "_block"],
    )


def block_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    block_rows: int = 1000,
    keep: Materializer = materialize,
) -> DataFrame:
    """Run a many-to-many inner join, splitting large keys into blocks to reduce output skew."""
    left, right, key = split_large_keys(left, right, on, block_rows, keep)
    # Set the partition count explicitly, or Spark would coalesce partitions by their input size.
    num_partitions = partition_count(left.sparkSession)
    return (
        left.repartition(num_partitions, *key)
        .join(right.hint("merge"), key)
        .drop("_block")
    )


def salt_count_expr(rows: DataFrame, key: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salt values per key, or None if no key is hot."""
    key_hash = f"xxhash64({', '.join(key)})"
    counts_df = (
        sample_for_partitioning(rows.selectExpr(f"{key_hash} AS key_hash"))
        .groupBy("key_hash")
        .count()
    )
    hashes_by_salt_count = defaultdict(list)
    for hash_value, sample_count in counts_df.filter(
        f"count > {SAMPLES_PER_BUCKET}"
    ).collect():
        hashes_by_salt_count[
            1 << (sample_count // SAMPLES_PER_BUCKET).bit_length()
        ].append(f"{hash_value}L")
    when_clauses = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return f"CASE {' '.join(when_clauses)} ELSE 1 END" if when_clauses else None


def _scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables, ignoring projections and joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
