"""Training data for the classifiers: corpus-wide feature counts and size-capped stratified samples."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.columns import broadcast_or_salted_join
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import Materializer

_HASH_RANGE = 1 << 62
# Each class is first downsampled to this multiple of its row limit to keep the shuffle small.
_OVERSAMPLING_FACTOR = 2


def count_corpus_features(
    docs: DataFrame, extract_feature_ids: Callable[[bytes], np.ndarray], n_features: int
) -> np.ndarray:
    """Count occurrences of each feature index returned by `extract_feature_ids` across all texts.

    Each task pre-aggregates its texts, so neither a task nor the job emits over `n_features` counts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, extract_feature_ids(text.as_py() or b""), 1)
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch({"cell": feature_ids, "n": counts[feature_ids]})

    texts = spread(docs.select(F.col("text").cast("binary")))
    partial_counts = texts.mapInArrow(count_partition, "cell bigint, n bigint")
    merged_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_features, np.int64)
    totals[merged_counts["cell"].to_numpy()] = merged_counts["n"].to_numpy()
    return totals


def sample_by_label(
    examples: DataFrame,
    rows_per_label: int,
    bytes_per_label: int,
    materializer: Materializer,
) -> DataFrame:
    """Sample distinct, untruncated texts per `label` by text hash, within the row and byte limits.

    Returns `label`, `text`, the hash as `draw`, and `label_rows`, the size of the class before
    sampling. Rows with a null label or whitespace-only text are excluded.
    """
    examples = examples.select("label", "text").filter("label IS NOT NULL")
    hashed = examples.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)))
    is_eligible = F.col("text").rlike(r"\S") & (
        F.octet_length("text") <= bytes_per_label
    )
    # Duplicates share a hash, so the sampling rate is based on distinct texts rather than rows.
    label_counts = materializer(
        hashed.groupBy("label").agg(
            F.count("*").alias("label_rows"),
            F.count_distinct(F.when(is_eligible, F.col("draw"))).alias("label_texts"),
        )
    )
    min_label_texts = (
        label_counts.filter("label_texts > 0").agg(F.min("label_texts")).first()[0] or 1
    )

    def is_sampled(n_texts: Column | int) -> Column:
        return (
            F.col("draw") / _HASH_RANGE * n_texts
            <= _OVERSAMPLING_FACTOR * rows_per_label
        )

    # The first filter does not use the label, so it can be pushed down below the join that adds it.
    candidates = (
        broadcast_or_salted_join(
            hashed.filter(is_sampled(min_label_texts)), label_counts, ["label"]
        )
        .filter(is_sampled(F.col("label_texts")) & is_eligible)
        .drop("label_texts")
        .dropDuplicates(["label", "draw"])
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = top_n_per_key(candidates, ["label"], ["draw"], rows_per_label).withColumn(
        "bytes", cumulative_bytes
    )
    return sample.filter(F.col("bytes") <= bytes_per_label).drop("bytes")
