"""Tests for exact, near-duplicate and line-level deduplication against Python references."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import near_dedup
from shelfwatch.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_duplicate_groups,
    split_duplicate_candidates,
)
from shelfwatch.llm.line_dedup import BoilerplateRule, drop_common_lines
from shelfwatch.llm.minhash import COORDINATES, NearDedupConfig
from shelfwatch.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from shelfwatch.llm.perfect_hash import PerfectHash
from shelfwatch.llm.tables import read_corpus_table
from tests.llm.corpus import generate_text, replace_words, texts_frame
from tests.support import assert_same_rows, rows_of


def test_candidates_include_all_duplicates_and_few_unique_rows(spark):
    value_expr = "CASE WHEN id < 4096 THEN 0 WHEN id < 6000 THEN id div 2 ELSE id END"
    df = spark.range(20_000).selectExpr(
        "id", f"sha2(string({value_expr}), 256) AS text_sha256"
    )
    unique_df, candidates_df = split_duplicate_candidates(df, max_filter_words=1 << 20)
    assert unique_df.filter("id < 6000").isEmpty()
    assert 6000 <= candidates_df.count() == 20_000 - unique_df.count() < 7000


def test_saturated_filter_does_not_change_results(spark):
    docs_df = texts_frame(spark, [f"text {n % 300}" for n in range(500)])
    assert rows_of(find_exact_duplicate_groups(docs_df, max_filter_words=1)) == rows_of(
        find_exact_duplicate_groups(docs_df)
    )


def test_removes_exact_duplicates_without_python_udfs(spark, capsys):
    docs_df = texts_frame(spark, ["a", "A", None, "", "Ä", "ä"])
    deduped_df = drop_exact_copies(docs_df.union(docs_df))
    assert rows_of(deduped_df) == [(1, "A"), (3, ""), (4, "Ä"), (5, "ä")]
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out


def expected_duplicate_groups(texts):
    words = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))} if w else set()
        for w in words
    ]
    group_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [low if label == high else label for label in group_ids]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


@pytest.fixture(scope="module")
def near_copies():
    """Return a near-threshold cluster, a chain of successive edits, and texts sharing a passage."""
    cluster = [replace_words(generate_text(150), 1 + n % 7, n) for n in range(150)]
    chain = [generate_text(120, 1)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 2, step))
    overlapping = [
        f"{generate_text(5 + n, n + 10)} {generate_text(60, 2)}" for n in range(40)
    ]
    texts = cluster + chain + overlapping + cluster[:20] * 2
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "nearness", [NearDedupConfig(), NearDedupConfig(block_rows=16, block_shingles=2000)]
)
def test_near_duplicate_groups_match_all_pairs_comparison(spark, near_copies, nearness):
    groups_df = find_near_duplicate_groups(texts_frame(spark, near_copies), nearness)
    assert rows_of(groups_df) == expected_duplicate_groups(near_copies)


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    find_tiles = near_dedup._unsettled_tiles
    node_counts = []

    def find_tiles_spy(*args):
        tiles_df = find_tiles(*args)
        node_counts.append(tiles_df.select("node").distinct().count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_unsettled_tiles", find_tiles_spy)
    texts = [
        f"{generate_text(200)} own{n} {generate_text(40 + n % 30, n + 1)}"
        for n in range(600)
    ]
    groups_df = find_near_duplicate_groups(
        texts_frame(spark, texts), NearDedupConfig(block_rows=16)
    )
    assert groups_df.filter("kept").count() == 600 and node_counts[0] < 60


def test_pairs_match_at_similarity_threshold_but_not_below(spark):
    def make_numbered_text(seed, count):
        return " ".join(f"w{seed}-{n}" for n in range(count))

    texts = [
        make_numbered_text(seed, count)
        for seed in range(200)
        for count in (104, 79 - seed % 2)
    ]
    docs_df = texts_frame(spark, [*texts, None])
    deduped_df = drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id IN (0, 400)"))
    )
    assert rows_of(deduped_df, "doc_id") == [
        (n,) for n in [*range(401), 400] if n % 4 != 1
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    config, estimates = NearDedupConfig(), []
    for seed in range(300):
        words = [f"w{seed}-{n}".encode() for n in range(104)]
        full_signature, prefix_signature = (
            config.sketch(b" ".join(words[:count]))[2] for count in (104, 79)
        )
        estimates.append(np.mean(full_signature == prefix_signature))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) == pytest.approx(
        np.sqrt(0.75 * 0.25 / COORDINATES), rel=0.15
    )


@pytest.mark.parametrize("size", [0, 1, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (size, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.level_bits.sum() <= 4 * size + 256


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, -1])
def test_drops_common_lines_with_and_without_broadcast(spark, max_broadcast_bytes):
    rng = random.Random(0)
    line_pool = [f"{n:040}" for n in range(300)] + ["é" * 39, "é" * 40, ""] * 40
    docs = [rng.choices(line_pool, k=12) for _ in range(150)]
    doc_ids_by_line = {
        line: [n for n, lines in enumerate(docs) if line in lines] for line in line_pool
    }
    expected = []
    for n, lines in enumerate(docs):
        retained_lines = [
            x
            for x in lines
            if len(x) < 40 or len(doc_ids_by_line[x]) < 5 or doc_ids_by_line[x][-1] == n
        ]
        expected.append((n, "\n".join(retained_lines), 12, 12 - len(retained_lines)))
    rule = BoilerplateRule(shard_lines=16, max_broadcast_bytes=max_broadcast_bytes)
    assert (
        rows_of(drop_common_lines(texts_frame(spark, map("\n".join, docs)), rule))
        == expected
    )


def test_line_dedup_handles_edge_cases_without_broadcast(spark, awkward_corpus):
    docs_df = read_corpus_table(spark, awkward_corpus, "documents")
    no_broadcast_rule = BoilerplateRule(max_broadcast_bytes=-1)
    assert_same_rows(
        drop_common_lines(docs_df, no_broadcast_rule),
        drop_common_lines(docs_df).collect(),
    )
    assert drop_common_lines(docs_df.filter(F.lit(False)), no_broadcast_rule).isEmpty()
