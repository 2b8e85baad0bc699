"""Lexicon-based toxicity scoring of deobfuscated text.

Labelled documents are used to build a lexicon of cues: words and character n-grams that are much
more frequent in toxic texts than in clean ones. A text is scored by how many of its distinct words
are cues and how many contain one, adjusted for length because long texts match some cues by chance.
"""

from collections.abc import Collection
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    SPACE,
    to_code_points,
    apply_in_chunks,
    mix64,
    sigmoid,
    sorted_unique,
    hash_windows,
    hash_words,
)
from shelfwatch.llm.columns import pack_row, apply_text_udf, unpack_row
from shelfwatch.llm.deobfuscation import deobfuscate
from shelfwatch.llm.training import sample_by_label
from shelfwatch.operators.frames import union_all
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import scratch

NGRAM_LENGTHS = (4, 5)
# Priors: the fraction of features that are cues, and how many times more frequent a cue is in
# toxic texts. All other features are assumed to be equally frequent in both classes.
CUE_PRIOR = 3e-4
CUE_LIFT = 250
# Features whose log-odds of being a cue fall below this threshold are pruned.
MIN_LOG_ODDS = -4
_MEASURES_SCHEMA = "struct<n_words bigint, are_cues double, hold_cues double>"
_PREDICTORS = ("1D", "log1p(are_cues)", "log1p(hold_cues)", "ln((n_words + 1) / 100)")
# Fixed-point scale for cue strengths, so that totals do not depend on summation order.
_STRENGTH_SCALE = 1 << 20
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25
_PREFILTER_MASK = (1 << 18) - 1


@dataclass(frozen=True)
class Lexicon:
    """A non-empty, sorted array of feature hashes, with the log-odds that each is a cue."""

    cues: np.ndarray
    log_odds: np.ndarray

    def measure(self, plain: Column) -> Column:
        """Count a deobfuscated text's distinct words, and how many of them are or contain cues."""

        def measure_batch(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(self._measure, texts)

        return F.arrow_udf(measure_batch, _MEASURES_SCHEMA)(plain)

    def measure_example(self, plain: Column, log_ratio: float) -> Column:
        """Compute leave-one-out counts for a training text, so it is measured like unseen text."""

        def measure_text(text: bytes) -> tuple[int, float, float]:
            words = set(text.split())
            return (
                len(words),
                *self._strengths(words, log_ratio).sum(axis=1) / _STRENGTH_SCALE,
            )

        return apply_text_udf(measure_text, _MEASURES_SCHEMA, plain)

    def _measure(self, plain: pa.Array) -> pa.Array:
        non_empty_indices = np.flatnonzero(pc.binary_length(plain).to_numpy())
        tokenized = pc.ascii_split_whitespace(plain.take(non_empty_indices))
        words = tokenized.flatten().dictionary_encode()
        strengths = self._strengths(words.dictionary.cast(pa.binary()).to_numpy(False))
        packed_ids = (
            non_empty_indices[pc.list_parent_indices(tokenized).to_numpy()] << 32
            | words.indices.to_numpy()
        )
        text_ids, word_ids = np.divmod(sorted_unique(packed_ids), 1 << 32)
        cue_counts = (
            np.bincount(text_ids, row[word_ids], len(plain)) / _STRENGTH_SCALE
            for row in strengths
        )
        n_words = np.bincount(text_ids, minlength=len(plain))
        return pa.StructArray.from_arrays(
            [n_words, *cue_counts], ["n_words", "are_cues", "hold_cues"]
        )

    def _strengths(
        self, words: Collection[bytes], own_log_ratio: float = 0.0
    ) -> np.ndarray:
        """Return two rows of scaled cue probabilities: each word's own, and the max over its features."""
        word_ids, features = _extract_features(words)
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.cues & _PREFILTER_MASK] = True
        candidates = np.flatnonzero(prefilter[features & _PREFILTER_MASK])
        cue_indices = np.minimum(
            self.cues.searchsorted(features[candidates]), len(self.cues) - 1
        )
        is_match = self.cues[cue_indices] == features[candidates]
        word_ids = word_ids[candidates[is_match]]
        cue_indices = cue_indices[is_match]
        log_odds = (
            self.log_odds[cue_indices]
            - own_log_ratio * np.bincount(cue_indices)[cue_indices]
        )
        probabilities = sigmoid(log_odds) * (log_odds >= MIN_LOG_ODDS)
        strengths = np.zeros((2, len(words)))
        is_whole_word = candidates[is_match] < len(words)
        strengths[0, word_ids[is_whole_word]] = probabilities[is_whole_word]
        np.maximum.at(strengths[1], word_ids, probabilities)
        return np.round(strengths * _STRENGTH_SCALE)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with regression weights for `_PREDICTORS`, or a `constant` score if untrained."""

    character_model: np.ndarray
    lexicon: Lexicon | None = None
    weights: tuple[float, ...] = ()
    constant: float = 0.0


def fit_toxicity_model(
    examples: DataFrame,
    character_model: np.ndarray,
    rows_per_label: int = 3000,
    bytes_per_label: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on `text` and `label` (1 toxic, 0 clean), ignoring other labels.

    Executors deobfuscate and count features in a sample of distinct, untruncated texts capped by
    `rows_per_label` and `bytes_per_label`; sample weights restore the original class proportions.
    Most near-duplicates are removed, since all their words would otherwise look like cues. With
    only one class or no cues, every text containing letters scores the sample's toxic fraction,
    or 0 if the sample is empty.
    """
    with scratch(examples.sparkSession) as materialize_temp:
        binary_examples = examples.filter("label IN (0, 1)")
        sample = materialize_temp(
            sample_by_label(
                binary_examples, rows_per_label, bytes_per_label, materialize_temp
            )
        )
        train_df = materialize_temp(
            spread(sample).withColumn(
                "text", deobfuscate(F.col("text"), character_model)
            )
        )
        keyed = train_df.withColumn(
            "copy_key", apply_text_udf(_compute_dedup_key, "bigint", F.col("text"))
        )
        train_df = spread(
            materialize_temp(top_n_per_key(keyed, ["label", "copy_key"], ["draw"], 1))
        )
        toxic_fraction = train_df.agg(F.avg("label")).first()[0] or 0.0
        if toxic_fraction in (0, 1):
            return ToxicityModel(character_model, constant=toxic_fraction)
        # Each distinct word in a text adds its label's log-likelihood ratio to its features' log-odds.
        log_ratios = [
            log(lift / (1 + toxic_fraction * (CUE_LIFT - 1))) for lift in (1, CUE_LIFT)
        ]
        lexicon = _build_lexicon(train_df, log_ratios)
        if not len(lexicon.cues):
            return ToxicityModel(character_model, constant=toxic_fraction)
        features_df = union_all(
            train_df.filter(F.col("label") == label).withColumn(
                "measures", lexicon.measure_example(F.col("text"), log_ratio)
            )
            for label, log_ratio in enumerate(log_ratios)
        )
        weights = _fit_logistic_regression(
            features_df.select("label", "label_rows", "draw", "measures.*")
        )
    return ToxicityModel(character_model, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, to every row.

    A null text or one without letters scores 0. Each distinct word counts once, regardless of
    position or text length. Duplicate rows get identical scores, empty input gives empty output,
    and an existing `score` column is overwritten.
    """
    if model.lexicon is None:
        score = F.when(F.col("text").rlike(r"\p{L}"), float(model.constant)).otherwise(
            0.0
        )
        return unpack_row(pack_row(docs, score.alias("score")), "score")
    features = model.lexicon.measure(
        deobfuscate(F.col("row.text"), model.character_model)
    )
    features_df = (
        spread(pack_row(docs))
        .withColumn("measures", features)
        .select("row", "measures.*")
    )
    logit = sum(weight * F.expr(sql) for weight, sql in zip(model.weights, _PREDICTORS))
    score = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)
    return unpack_row(features_df.withColumn("score", score), "score")


def _extract_features(words: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes for all words, followed by their character n-grams."""
    joined = b" ".join(words)
    code_points = to_code_points(f" {joined.decode()} ").astype(np.uint64)
    char_to_word = np.cumsum(code_points == SPACE, dtype=np.int32) - 1
    word_ids = [np.arange(len(words), dtype=np.int32)]
    hashes = [hash_words(joined)]
    for length in NGRAM_LENGTHS:
        ngrams = hash_windows(code_points, length)
        start_word = char_to_word[: len(ngrams)]
        end_word = char_to_word[length - 2 :][: len(ngrams)]
        hashes.append(ngrams[start_word == end_word])
        word_ids.append(start_word[start_word == end_word])
    return np.concatenate(word_ids), np.concatenate(hashes).view(np.int64)


def _compute_dedup_key(plain: bytes) -> int:
    """Return the MinHash of the text's five-word shingles, which near-duplicates usually share."""
    word_hashes = hash_words(plain)
    return int(
        mix64(hash_windows(word_hashes, min(len(word_hashes), 5))).view(np.int64).min()
    )


def _build_lexicon(plain: DataFrame, log_ratios: list[float]) -> Lexicon:
    """Collect the features that reach `MIN_LOG_ODDS`, or would with one fewer clean occurrence."""
    features = apply_text_udf(
        lambda text: _extract_features(set(text.split()))[1],
        "array<bigint>",
        plain.text,
    )
    total_log_ratio = sum(
        ratio * F.count_if(F.col("label") == label)
        for label, ratio in enumerate(log_ratios)
    )
    cues = (
        plain.select("label", F.explode(features).alias("cue"))
        .groupBy("cue")
        .agg((log(CUE_PRIOR) + total_log_ratio).alias("log_odds"))
        .filter(F.col("log_odds") - log_ratios[0] >= MIN_LOG_ODDS)
        .toArrow()
        .sort_by("cue")
    )
    return Lexicon(cues["cue"].to_numpy(), cues["log_odds"].to_numpy())


def _fit_logistic_regression(features_df: DataFrame) -> tuple[float, ...]:
    """Fit a ridge logistic regression of the sample's labels on `_PREDICTORS` by Newton's method."""
    examples = features_df.selectExpr(
        "label", "label_rows", "draw", *_PREDICTORS
    ).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
    labels = examples["label"].to_numpy().astype(np.int64)
    sample_weights = examples["label_rows"].to_numpy() / np.bincount(labels)[labels]
    sample_weights /= sample_weights.mean()
    predictors = np.column_stack(
        [c.to_numpy() for c in examples.columns[-len(_PREDICTORS) :]]
    )
    weights = np.zeros(len(_PREDICTORS))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(predictors @ weights)
        gradient = (
            predictors.T @ (sample_weights * (labels - probabilities))
            - _RIDGE_PENALTY * weights
        )
        neg_hessian = (
            predictors.T * sample_weights * probabilities * (1 - probabilities)
        ) @ predictors
        weights += np.linalg.solve(
            neg_hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return tuple(weights.tolist())
