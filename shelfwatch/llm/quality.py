"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded with surface features (character class
bigrams, word lengths and repetition rates), so one model works for all languages. The attention
layer learns which passages determine quality from document-level labels alone.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import attention
from shelfwatch.llm.arrays import (
    flatten_list_column,
    find_run_starts,
    hash_windows,
    hash_words,
)
from shelfwatch.llm.columns import pack_row, apply_text_udf, unpack_row
from shelfwatch.llm.training import sample_by_label
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import scratch

PASSAGE_WORDS = 64
MAX_WORD_LENGTH = 14
# ASCII character classes. Class 0 is reserved for non-ASCII bytes.
_CHAR_CLASSES = (
    " \t\v\f",
    "\n\r",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_SYMBOL_CLASS = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_COUNT = _SYMBOL_CLASS + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            _SYMBOL_CLASS,
        )
        for byte in range(128)
    ]
    + [0] * 128
)
_IS_WORD_BYTE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
NUM_FEATURES = _CHAR_CLASS_COUNT**2 + MAX_WORD_LENGTH + 3
# Added to each feature's standard deviation so scaling does not inflate features rare in training.
_MIN_STDDEV = 0.05

_PREDICTION_SCHEMA = "struct<score double, n_passages int, key_passage int>"


@dataclass(frozen=True)
class QualityModel:
    """An attention network over standardised passage features, or a `constant` score if untrained."""

    network: attention.AttentionNetwork | None = None
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0
    constant: float = 1.0

    def judge(self, text: bytes) -> tuple[float, int, int | None]:
        """Return the probability of good quality, passage count and highest-attention passage index."""
        passages = (encode_passages(text) - self.centre) / self.spread
        if not len(passages):
            return 0.0, 0, None
        if self.network is None:
            return self.constant, len(passages), 0
        result = attention.forward(self.network, passages, np.array([len(passages)]))
        return (
            float(result.probability[0]),
            len(passages),
            int(result.attention.argmax()),
        )


def fit_quality_model(
    examples: DataFrame, rows_per_label: int = 1000, bytes_per_label: int = 16 << 20
) -> QualityModel:
    """Fit a model on `text` and `label` (1 good, 0 bad), ignoring other labels and blank texts.

    Executors encode a sample of distinct, untruncated texts capped by `rows_per_label` and
    `bytes_per_label`; sample weights restore the original class proportions. With only one class,
    every non-blank text gets that label as its score. With no examples, it scores 1.
    """
    with scratch(examples.sparkSession) as materialize_temp:
        binary_examples = examples.filter("label IN (0, 1)")
        sample = materialize_temp(
            sample_by_label(
                binary_examples, rows_per_label, bytes_per_label, materialize_temp
            )
        )
        features = apply_text_udf(
            lambda text: encode_passages(text).ravel(), "array<float>", sample.text
        )
        bags = spread(sample).select(
            "label", "label_rows", "draw", features.alias("passages")
        )
        bags = bags.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    labels = bags["label"].to_numpy().astype(np.int64)
    if len(set(labels)) < 2:
        return QualityModel(constant=float(labels.min(initial=1)))
    values, lengths = flatten_list_column(bags["passages"])
    passages = values.reshape(-1, NUM_FEATURES)
    mean = passages.mean(axis=0)
    stddev = passages.std(axis=0) + _MIN_STDDEV
    sample_weights = bags["label_rows"].to_numpy() / np.bincount(labels)[labels]
    network = attention.train(
        (passages - mean) / stddev, lengths // NUM_FEATURES, labels, sample_weights
    )
    return QualityModel(network, mean, stddev)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1), `n_passages` and `key_passage` to every row.

    Texts are never truncated. `key_passage` is the zero-based index of the passage with the highest
    attention weight, the first one on a tie. A null or blank text scores 0 and has no passages.
    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the output names are overwritten.
    """
    prediction = apply_text_udf(model.judge, _PREDICTION_SCHEMA, F.col("row.text"))
    scored = (
        spread(pack_row(docs))
        .withColumn("verdict", prediction)
        .select("row", "verdict.*")
    )
    return unpack_row(scored, "score", "n_passages", "key_passage")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `min_score`, leaving columns unchanged."""
    return spread(docs).filter(
        apply_text_udf(model.judge, _PREDICTION_SCHEMA, F.col("text")).score
        >= min_score
    )


def encode_passages(text: bytes) -> np.ndarray:
    """Return a feature matrix with one row per passage of about `PASSAGE_WORDS` words."""
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return np.empty((0, NUM_FEATURES), np.float32)
    n_passages = max(round(len(word_hashes) / PASSAGE_WORDS), 1)
    word_passage_ids = np.arange(len(word_hashes)) * n_passages // len(word_hashes)
    text_bytes = np.frombuffer(b" " + text.strip() + b" ", np.uint8)
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[text_bytes]))
    starts = boundaries[::2]
    lengths = np.minimum(boundaries[1::2] - boundaries[::2], MAX_WORD_LENGTH)
    classes = _BYTE_TO_CLASS[text_bytes]
    bigram_passage_ids = np.repeat(
        word_passage_ids, np.diff(starts, append=len(text_bytes) - 1)
    )

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, -1)
        return counts / counts.sum(axis=1, keepdims=True)

    padded = np.concatenate([np.zeros(2, np.uint64), word_hashes])
    repeat_masks = (
        word_hashes == padded[1:-1],
        _is_repeated(word_hashes + word_passage_ids.astype(np.uint64)),
        _is_repeated(hash_windows(padded, 3)),
    )
    feature_groups = [
        np.sqrt(
            compute_frequencies(
                bigram_passage_ids,
                classes[:-1] * _CHAR_CLASS_COUNT + classes[1:],
                _CHAR_CLASS_COUNT**2,
            )
        ),
        np.sqrt(compute_frequencies(word_passage_ids, lengths - 1, MAX_WORD_LENGTH)),
        *(
            compute_frequencies(word_passage_ids, mask, 2)[:, 1:]
            for mask in repeat_masks
        ),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, find_run_starts(values[order]))] = False
    return is_duplicate
