"""Task-local MinHash deduplication steps, each operating on one text or one bounded-size tile."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfwatch.llm.arrays import (
    flatten_list_column,
    find_run_starts,
    mix64,
    sorted_unique,
    hash_windows,
    hash_words,
)

COORDINATE_BITS = 7
COORDINATES = 1 << COORDINATE_BITS
# A token packs the coordinate into its low bits and 41 bits of the MinHash value above them.
_TOKEN_MASK = (1 << 48) - 1
_COORDINATE_MASK = COORDINATES - 1
_PERMUTATIONS = mix64(np.arange(1, COORDINATES + 1, dtype=np.uint64))[:, None] | 1
_SHINGLES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 1 << 14
_MERGE_STEPS = (0, 2, 16, COORDINATES * 3 // 4, COORDINATES)


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent.

    `miss_rate` is the signatures' false negative rate for a pair exactly at the threshold; it drops
    sharply for more similar pairs. `block_rows` and `block_shingles` limit how much of a large
    group one task processes and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 1e-6
    block_rows: int = 1024
    block_shingles: int = 1 << 20

    @property
    def least_collisions(self) -> int:
        """The minimum number of signature coordinates on which a candidate pair must match."""
        p, n = self.percent / 100, COORDINATES
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)

    def reached(self, overlap, size, other_size):
        """Check the Jaccard threshold from intersection and set sizes. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text under `shingle_words` is one shingle."""
        word_hashes = hash_words(text)
        width = min(self.shingle_words, max(len(word_hashes), 1))
        return sorted_unique(mix64(hash_windows(word_hashes, width)).view(np.int64))

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return a text's shingle count, shingle set hash and MinHash signature as tokens."""
        shingles = self.shingles(text).view(np.uint64)
        min_hashes = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = _PERMUTATIONS * shingles[start : start + _SHINGLES_PER_BATCH]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        tokens = (min_hashes << COORDINATE_BITS & _TOKEN_MASK).view(
            np.int64
        ) + np.arange(COORDINATES)
        return len(shingles), xxh3_128_digest(shingles), tokens


def count_collisions(
    tile: pa.Table, config: NearDedupConfig, min_collisions: int
) -> pa.Table:
    """Find the pairs between two blocks of a posting list with at least `min_collisions` matches.

    Pairs that are already connected or differ too much in size are skipped. Results are returned
    as adjacency lists, with one row per `node` and pair of buckets (`parcel` values) in which it
    has a candidate. Each pair is listed in `partners` in one direction only.
    """
    columns = ("node", "label", "parcel", "n_shingles", "block")
    nodes, labels, buckets, sizes, blocks = (tile[name].to_numpy() for name in columns)
    order_keys = nodes if tile["low"][0] == tile["high"][0] else blocks
    pair_mask = (order_keys[:, None] < order_keys) & (labels[:, None] != labels)
    pair_mask &= config.reached(np.minimum.outer(sizes, sizes), sizes[:, None], sizes)
    left, right = _merge_posting_lists(tile, np.argwhere(pair_mask), min_collisions).T
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    group_keys = src * len(tile) + np.sort(buckets).searchsorted(buckets)[dst]
    order = np.argsort(group_keys)
    starts = find_run_starts(group_keys[order])
    forward_edges = np.flatnonzero(order < len(left))
    offsets = forward_edges.searchsorted(np.append(starts, len(order)))
    group_src = src[order[starts]]
    group_dst = dst[order[starts]]
    return pa.table(
        {
            "low": np.minimum(buckets[group_src], buckets[group_dst]),
            "high": np.maximum(buckets[group_src], buckets[group_dst]),
            "node": nodes[group_src],
            "partners": pa.ListArray.from_arrays(
                offsets, nodes[dst[order[forward_edges]]]
            ),
        }
    )


def _merge_posting_lists(
    tile: pa.Table, pairs: np.ndarray, min_collisions: int
) -> np.ndarray:
    """Return the row index `pairs` that reach `min_collisions` and first collide in this list.

    The left row's posting lists are merged in batches, rarest first. A pair is pruned as soon as it
    appears in an earlier list or the remaining lists cannot bring it to the threshold.
    """
    tokens, lengths = flatten_list_column(tile["tokens"])
    rows = np.repeat(np.arange(len(tile)), lengths)
    positions = tile["place"].to_numpy()
    by_rarity = np.full((len(tile), COORDINATES), -1)
    by_coordinate = by_rarity - 1
    by_rarity[np.arange(COORDINATES) < lengths[:, None]] = tokens
    by_coordinate[rows, tokens & _COORDINATE_MASK] = tokens
    matched_pairs = [pairs[:0]]
    for batch_start in range(0, len(pairs), _PAIRS_PER_BATCH):
        left, right = pairs[batch_start : batch_start + _PAIRS_PER_BATCH].T
        counts = np.zeros(len(left), np.int64)
        for start, end in pairwise(_MERGE_STEPS):
            left_tokens = by_rarity[left, start:end]
            hits = (
                by_coordinate[right[:, None], left_tokens & _COORDINATE_MASK]
                == left_tokens
            )
            already_seen = (hits & (np.arange(start, end) < positions[left, None])).any(
                axis=1
            )
            counts += hits.sum(axis=1)
            can_match = counts + np.maximum(lengths[left] - end, 0) >= min_collisions
            left, right, counts = (
                arr[can_match & ~already_seen] for arr in (left, right, counts)
            )
        matched_pairs.append(np.column_stack([left, right]))
    return np.concatenate(matched_pairs)


def verify_candidate_pairs(tile: pa.Table, config: NearDedupConfig) -> pa.Table:
    """Verify a tile's `partners` on full shingle sets and return spanning edges between labels.

    Pairs that are already connected within the tile are skipped.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy()
    shingles, sizes = flatten_list_column(tile["shingles"])
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    partners, counts = flatten_list_column(tile["partners"])
    components = labels.copy()
    in_current_set = np.zeros(len(vocabulary), bool)
    for row, candidates in enumerate(
        np.split(nodes.searchsorted(partners), np.cumsum(counts)[:-1])
    ):
        candidates = candidates[components[candidates] != components[row]]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[row]] = True
        hits = in_current_set[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_current_set[shingle_sets[row]] = False
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        to_merge = components[
            np.append(
                candidates[config.reached(overlap, sizes[row], sizes[candidates])], row
            )
        ]
        components[np.isin(components, to_merge)] = to_merge.min()
    return pa.table({"a": labels, "b": components}).filter(labels != components)
