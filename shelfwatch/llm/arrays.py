"""Texts and hashes as NumPy arrays, for use inside tasks."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")
# 2**64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def hash_words(text: bytes) -> np.ndarray:
    """A hash of each word between ASCII white space, with A to Z lower-cased."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_code_points(text: str) -> np.ndarray:
    """The text as an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_letter(points: np.ndarray) -> np.ndarray:
    """Which code points are letters, in any script."""
    return np.strings.isalpha(points.view("U1"))


def normalize_letters(text: bytes) -> np.ndarray:
    """The lower-cased letters as code points, with one space around each run of them."""
    points = to_code_points(f" {text.decode(errors='replace').lower()} ")
    letters = is_letter(points)
    wanted = np.ones(len(points), bool)
    wanted[1:] = letters[1:] | letters[:-1]
    return np.where(letters, points, np.uint32(SPACE))[wanted]


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply a function to a few megabytes of whole texts at a time, which bounds its memory."""
    texts = texts.fill_null("").cast(pa.string())
    starts = find_run_starts(
        np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
    )
    cuts = pairwise([0, *starts[1:], len(texts)])
    return pa.concat_arrays([function(texts[start:end]) for start, end in cuts])


def flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of an Arrow list column, and the length of each list."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
