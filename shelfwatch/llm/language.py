"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is a unit vector of hashed character n-grams. Spherical k-means fits a few centroids per
language, so that prose, menus and short snippets can be modelled separately. A text is rejected if
it is much farther from its nearest centroid than that language's training examples are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    SPACE,
    normalize_letters,
    flatten_list_column,
    find_run_starts,
    hash_windows,
)
from shelfwatch.llm.columns import pack_row, apply_text_udf, unpack_row
from shelfwatch.llm.training import count_corpus_features, sample_by_label
from shelfwatch.operators.skew import partition_count, spread
from shelfwatch.sources.files import scratch

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
KMEANS_ITERATIONS = 10
# Every task receives all centroids, so this caps their total size at 256 MB.
MAX_CENTROIDS = 1024
# Rejection threshold, as a fraction of a language's 1st-percentile training cosine similarity.
ACCEPTED_SHARE = 0.5

_PREDICTION_SCHEMA = "struct<lang_pred string, score double, rejected boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, plus a language and minimum cosine similarity for each column of `centroids`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def classify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        features, weights = _compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids[features]
        best = similarities.argmax()
        rejected = bool(similarities[best] < self.least_cosines[best])
        return self.languages[best], min(float(similarities[best]), 1.0), rejected


def fit_language_model(
    examples: DataFrame,
    centroids_per_language: int = 4,
    rows_per_language: int = 1000,
    bytes_per_language: int = 16 << 20,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Document frequencies are computed over all examples. Each language is then clustered in its own
    task, on a deduplicated sample bounded by `rows_per_language` and `bytes_per_language`. Empty
    input gives a model with no languages.
    """
    labelled = examples.select(F.col("lang").alias("label"), "text").filter(
        "label IS NOT NULL"
    )
    doc_counts = count_corpus_features(
        labelled, _document_frequency_indices, NUM_FEATURES + 1
    )
    idf = np.log((1 + doc_counts[NUM_FEATURES]) / (1 + doc_counts[:NUM_FEATURES])) + 1

    def cluster_sample(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample, idf, centroids_per_language)

    with scratch(examples.sparkSession) as materialize_temp:
        clusters = materialize_temp(
            sample_by_label(
                labelled, rows_per_language, bytes_per_language, materialize_temp
            )
            .select("label", "draw", F.col("text").cast("binary"))
            .repartition(partition_count(examples.sparkSession), "label")
            .groupBy("label")
            .applyInArrow(
                cluster_sample,
                "label string, centroid array<float>, least_cosine double",
            )
        )
        if clusters.count() > MAX_CENTROIDS:
            raise ValueError(
                f"over {MAX_CENTROIDS} centroids: lower centroids_per_language"
            )
        cluster_table = clusters.toArrow().sort_by("label")
    centroids = (
        flatten_list_column(cluster_table["centroid"])[0]
        .reshape(-1, NUM_FEATURES)
        .T.copy()
    )
    thresholds = cluster_table["least_cosine"].to_numpy()
    return LanguageModel(idf, centroids, cluster_table["label"].to_pylist(), thresholds)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full `text`, adding `lang_pred`, its cosine `score` and `rejected`.

    Rejected texts still report their nearest language. If the text is null or has no letters, or
    the model has no languages, the row is rejected with `und` and score 0. Ties go to the language
    that sorts first. Duplicate rows get identical results, empty input gives empty output, and
    input columns that share a name with an output column are overwritten.
    """
    prediction = apply_text_udf(model.classify, _PREDICTION_SCHEMA, F.col("row.text"))
    classified = (
        spread(pack_row(docs))
        .withColumn("verdict", prediction)
        .select("row", "verdict.*")
    )
    return unpack_row(classified, "lang_pred", "score", "rejected")


def _count_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    code_points = normalize_letters(text).astype(np.uint64)
    ngram_hashes = [hash_windows(code_points[code_points != SPACE], 1)]
    ngram_hashes += [
        hash_windows(code_points, width) for width in range(2, MAX_NGRAM_LENGTH + 1)
    ]
    features = np.sort(
        (np.concatenate(ngram_hashes) >> (64 - FEATURE_BITS)).astype(np.int32)
    )
    starts = find_run_starts(features)
    return features[starts], np.diff(starts, append=len(features))


def _document_frequency_indices(text: bytes) -> np.ndarray:
    """Return the distinct feature indices and, if there are any, the document counter's index."""
    features, _ = _count_terms(text)
    return np.append(features, NUM_FEATURES) if len(features) else features


def _compute_tfidf_vector(
    text: bytes, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_terms(text)
    weights = (1 + np.log(counts)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _fit_centroids(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    vectors = (
        _compute_tfidf_vector(text.as_py(), idf)
        for text in sample.sort_by("draw")["text"]
    )
    vectors = [vector for vector in vectors if len(vector[0])]
    centroids, similarities = (
        _spherical_k_means(vectors, num_clusters) if vectors else ([], [0.0])
    )
    return pa.table(
        {
            "label": pa.repeat(sample["label"][0], len(centroids)),
            "centroid": pa.array(
                [c.astype(np.float32) for c in centroids], pa.list_(pa.float32())
            ),
            "least_cosine": np.full(
                len(centroids), ACCEPTED_SHARE * np.quantile(similarities, 0.01)
            ),
        }
    )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Cluster sparse unit vectors; return unit centroids and each vector's best cosine similarity."""
    features, weights = (np.concatenate(arrays) for arrays in zip(*vectors))
    lengths = np.array([len(vector[0]) for vector in vectors])
    starts = np.cumsum(lengths) - lengths
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        flat_indices = np.repeat(assignments, lengths) * NUM_FEATURES + features
        sums = np.bincount(flat_indices, weights, num_clusters * NUM_FEATURES).reshape(
            num_clusters, NUM_FEATURES
        )
        centroids = [total / np.linalg.norm(total) for total in sums if total.any()]
        similarities = np.array(
            [np.add.reduceat(c[features] * weights, starts) for c in centroids]
        )
        assignments = similarities.argmax(axis=0)
    return centroids, similarities.max(axis=0)
