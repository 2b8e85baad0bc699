"""Normalization of leetspeak, spacing and repeated characters with a noisy-channel model.

Each run of identical characters is a lattice slot with a few candidates, each with a channel cost:
`1` may be `i` or `l`, `ooo` may be `o` or `oo`, and a dot or the space in `i d i o t` may be
deleted. Viterbi decoding picks the candidates that minimize the channel cost plus the cost under a
character trigram model of the corpus. Decoding is vectorized over all distinct words in a batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    SPACE,
    to_code_points,
    apply_in_chunks,
    is_letter,
    normalize_letters,
    concat_ranges,
    find_run_starts,
)
from shelfwatch.llm.training import count_corpus_features

# Maps digits and special characters to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
    "*": "aeiou",
}
# Channel costs in nats: the negative log-likelihood of each type of edit.
SUBSTITUTION_COST = 2.0
REPEATED_LETTER_COST = 5.0
INSERTED_GAP_COST = 2.5
SPACED_WORD_BREAK_COST = 5.0
ADJACENT_SYMBOL_COST = 9.0
# Minimum number of consecutive single-character tokens that may form a spaced-out word.
MIN_SPACED_RUN = 3

# Model alphabet: a word boundary, a to z, and hash buckets for all other letters.
ALPHABET_SIZE = 64
# Weights of the trigram, bigram, unigram and uniform estimates.
_INTERPOLATION_WEIGHTS = (0.95, 0.045, 0.004, 0.001)
_UNITS_PER_NAT = 16
_COST_BITS = 20
# Maximum slots per lattice. Longer words are split to bound the number of Viterbi steps.
_LATTICE_SLOTS = 128
_PUNCTUATION = ".,;:?\"'()"
_END, _ITSELF = ord("\n"), -1
_END_KIND, _LETTER_KIND, _GAP_KIND, _SPACING_KIND, _FIRST_LEET_KIND = range(5)
_RUN_CLASSES = 3


def _build_channel_model() -> list[list[tuple[int, int, float]]]:
    """Build the (letter, repeats, cost) candidates per character kind and run length (1, 2, 3+)."""
    slots = [[(_END, 1, 0.0)]] * _RUN_CLASSES
    slots += [
        [(_ITSELF, 1, 0.0)],
        [(_ITSELF, 2, 0.0), (_ITSELF, 1, REPEATED_LETTER_COST)],
        [(_ITSELF, 2, 0.0), (_ITSELF, 1, 0.0)],
    ]
    slots += [[(SPACE, 1, 0.0), (SPACE, 0, INSERTED_GAP_COST)]] * _RUN_CLASSES
    slots += [[(SPACE, 1, SPACED_WORD_BREAK_COST), (SPACE, 0, 0.0)]] * _RUN_CLASSES
    for char, letters in LEETSPEAK.items():
        separator = (
            SPACE,
            1,
            SUBSTITUTION_COST if char == "!" else ADJACENT_SYMBOL_COST,
        )
        non_letters = (
            [separator] if char.isdigit() else [separator, (SPACE, 0, separator[2])]
        )
        single = [(ord(letter), 1, SUBSTITUTION_COST) for letter in letters]
        doubled = [(ord(letter), 2, 2 * SUBSTITUTION_COST) for letter in letters]
        collapsed = [
            (ord(letter), 1, SUBSTITUTION_COST + REPEATED_LETTER_COST)
            for letter in letters
        ]
        slots += [
            non_letters + single,
            non_letters + doubled + collapsed,
            non_letters + collapsed,
        ]
    return slots


_CANDIDATE_COUNTS = np.array([len(candidates) for candidates in _build_channel_model()])
_CANDIDATE_OFFSETS = np.cumsum(_CANDIDATE_COUNTS) - _CANDIDATE_COUNTS
_LETTER, _TIMES, _COST = np.array(
    [
        (letter, n, round(cost * _UNITS_PER_NAT))
        for slot in _build_channel_model()
        for letter, n, cost in slot
    ]
).T
_ASCII_KIND = np.full(128, _GAP_KIND)
_ASCII_KIND[[ord(char) for char in LEETSPEAK]] = _FIRST_LEET_KIND + np.arange(
    len(LEETSPEAK)
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character trigram cost table on the corpus. It is uniform if there are no words."""
    trigrams = count_corpus_features(
        docs, _extract_trigrams, ALPHABET_SIZE**3
    ).reshape((ALPHABET_SIZE,) * 3)
    ngram_counts = (
        trigrams,
        trigrams.sum(axis=0),
        trigrams.sum(axis=(0, 1)),
        np.ones(ALPHABET_SIZE),
    )
    interpolated = sum(
        weight * counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        for weight, counts in zip(_INTERPOLATION_WEIGHTS, ngram_counts)
    )
    costs = -np.log(interpolated / interpolated.sum(axis=-1, keepdims=True))
    costs[:, 0, 0] = 0
    return np.round(costs * _UNITS_PER_NAT).astype(np.int16).ravel()


def deobfuscate(text: Column, character_model: np.ndarray) -> Column:
    """Return the most likely plain text as lowercase alphabetic words separated by single spaces.

    Numbers and punctuation are removed. Null text and text without letters become empty strings.
    """

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        return deobfuscate_texts(texts, character_model)

    return F.arrow_udf(deobfuscate_batch, "string")(F.make_valid_utf8(text))


def deobfuscate_texts(texts: pa.Array, character_model: np.ndarray) -> pa.Array:
    """Deobfuscate an Arrow array of texts. See `deobfuscate`."""
    return apply_in_chunks(
        lambda chunk: _deobfuscate_chunk(chunk, character_model), texts
    )


def _deobfuscate_chunk(texts: pa.Array, model: np.ndarray) -> pa.Array:
    spans, text_indices = _split_spans(texts)
    encoded = spans.dictionary_encode()
    words = _decode(encoded.dictionary, model).take(encoded.indices)
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = np.searchsorted(text_indices[non_empty], np.arange(len(texts) + 1))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.filter(non_empty)), " "
    )


def _split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return word spans and their source text indices, keeping spaced-out runs in one span."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(tokens.flatten(), _PUNCTUATION)
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    is_single_char = pc.utf8_length(words).to_numpy() <= 1
    starts = find_run_starts(2 * text_indices + is_single_char)
    lengths = np.diff(starts, append=len(words))
    is_span_start = np.repeat(
        ~is_single_char[starts] | (lengths < MIN_SPACED_RUN), lengths
    )
    is_span_start[starts] = True
    offsets = np.append(np.flatnonzero(is_span_start), len(words))
    return (
        pc.binary_join(pa.ListArray.from_arrays(offsets, words), " "),
        text_indices[is_span_start],
    )


def _decode(spans: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the minimum-cost decoding of each span."""
    code_points = to_code_points(
        "\n".join([*pc.utf8_rpad(spans, 1).to_numpy(zero_copy_only=False), ""])
    )
    starts = find_run_starts(code_points)
    code_points, run_lengths = code_points[starts], np.minimum(
        np.diff(starts, append=len(code_points)), _RUN_CLASSES
    )
    letter_mask = is_letter(code_points)
    ends = np.flatnonzero(code_points == _END)
    lengths = np.diff(ends, prepend=-1)

    def count_per_span(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, ends - lengths + 1, dtype=np.int32)

    # Only allow leetspeak substitutions in spans with a letter, so numbers aren't decoded as words.
    may_be_leet = np.repeat(count_per_span(letter_mask) > 0, lengths)
    kinds = np.where(may_be_leet, _ASCII_KIND[np.minimum(code_points, 127)], _GAP_KIND)
    kinds[letter_mask], kinds[ends] = _LETTER_KIND, _END_KIND
    gap_counts = count_per_span(kinds == _GAP_KIND)
    is_spaced_out = (gap_counts >= MIN_SPACED_RUN - 1) & (3 * gap_counts >= lengths)
    kinds[np.repeat(is_spaced_out, lengths) & (kinds == _GAP_KIND)] = _SPACING_KIND
    is_last = (concat_ranges(np.ones_like(lengths), lengths) % _LATTICE_SLOTS == 0) | (
        code_points == _END
    )
    best_path = _viterbi(
        kinds * _RUN_CLASSES + run_lengths - 1,
        _encode_symbols(code_points),
        is_last,
        model,
    )
    decoded = np.repeat(
        np.where(letter_mask, code_points, _LETTER[best_path]), _TIMES[best_path]
    )
    decoded = decoded[(decoded != SPACE) | (np.roll(decoded, 1) != SPACE)]
    lines = decoded.astype(np.uint32).tobytes().decode("utf-32-le").split("\n")[:-1]
    return pc.ascii_trim(pa.array(lines, pa.string()), " ")


def _viterbi(
    slot_types: np.ndarray,
    observed_symbols: np.ndarray,
    is_last: np.ndarray,
    model: np.ndarray,
) -> np.ndarray:
    """Return each slot's candidate index on the minimum-cost path. `is_last` marks lattice ends."""
    path = _CANDIDATE_OFFSETS[slot_types]
    counts = _CANDIDATE_COUNTS[slot_types]
    lattice_starts = np.flatnonzero(np.roll(is_last, 1))
    slot = lattice_starts[np.maximum.reduceat(counts, lattice_starts) > 1]
    context, cost, backpointer = np.zeros((3, len(slot)), np.int64)
    candidate_symbols = _encode_symbols(_LETTER)
    steps = []
    while len(slot):
        parent = np.repeat(np.arange(len(slot)), counts[slot])
        candidate = concat_ranges(path[slot], counts[slot])
        slot = slot[parent]
        context = context[parent]
        cost = cost[parent] + _COST[candidate]
        symbol = np.where(
            _LETTER[candidate] == _ITSELF,
            observed_symbols[slot],
            candidate_symbols[candidate],
        )
        for repeat in (1, 2):
            emitting = np.flatnonzero(_TIMES[candidate] >= repeat)
            trigram = context[emitting] * ALPHABET_SIZE + symbol[emitting]
            cost[emitting] += model[trigram]
            context[emitting] = np.where(
                symbol[emitting], trigram % ALPHABET_SIZE**2, 0
            )
        state = slot * ALPHABET_SIZE**2 + np.where(is_last[slot], 0, context)
        order = np.argsort(state << _COST_BITS | cost, kind="stable")
        best = order[find_run_starts(state[order])]
        steps.append((slot[best], candidate[best], backpointer[parent[best]]))
        backpointer = np.flatnonzero(~is_last[slot[best]])
        slot = slot[best[backpointer]] + 1
        context = context[best[backpointer]]
        cost = cost[best[backpointer]]
    on_path = np.empty(0, np.int64)
    for slot, candidate, backpointer in reversed(steps):
        on_path = np.concatenate([on_path, np.flatnonzero(is_last[slot])])
        path[slot[on_path]] = candidate[on_path]
        on_path = backpointer[on_path]
    return path


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    code_points = code_points.astype(np.int32)
    ascii_symbols = np.maximum(code_points - ord("a") + 1, 0)
    return np.where(
        code_points <= ord("z"), ascii_symbols, 27 + code_points % (ALPHABET_SIZE - 27)
    )


def _extract_trigrams(text: bytes) -> np.ndarray:
    """Return a text's character trigram indices, resetting the context at word boundaries."""
    symbols = _encode_symbols(normalize_letters(text))
    previous = symbols[:-1]
    second_previous = np.roll(previous, 1) * (previous > 0)
    return (second_previous * ALPHABET_SIZE + previous) * ALPHABET_SIZE + symbols[1:]
