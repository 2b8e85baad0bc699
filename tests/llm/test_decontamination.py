"""Tests for SimHash, the Hamming index and benchmark decontamination against Python references."""

import random

import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.decontamination import (
    ContaminationConfig,
    flag_contamination,
    find_contaminated_passages,
)
from shelfwatch.llm.simhash import HammingIndex, compute_window_fingerprints
from shelfwatch.llm.tables import SCHEMAS
from shelfwatch.operators.frames import local_frame
from tests.llm.corpus import connect_duckdb, generate_text, replace_words, texts_frame
from tests.support import rows_of


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def benchmark_frame(spark, texts):
    return local_frame(spark, enumerate(texts), SCHEMAS["benchmark"])


@pytest.mark.parametrize("widest", [1, 3, 9, 37])
def test_fingerprint_bits_match_window_majority_vote(spark, widest):
    rng = random.Random(widest)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(45)]
    rows = [(hashes, width, 3) for width in range(1, widest + 1)]
    df = local_frame(spark, rows, "features array<bigint>, width int, stride int")

    def expected_fingerprint(window):
        votes = (sum(value >> bit & 1 for value in window) for bit in range(64))
        return to_signed_int64(
            sum((2 * count > len(window)) << bit for bit, count in enumerate(votes))
        )

    assert rows_of(
        compute_window_fingerprints(df, widest), "width", "start", "fingerprint"
    ) == [
        (width, start, expected_fingerprint(hashes[start : start + width]))
        for width in range(1, widest + 1)
        for start in range(0, len(hashes) - width + 1, 3)
    ]


@pytest.mark.parametrize(
    "index",
    [
        *(HammingIndex(), HammingIndex(3, 4), HammingIndex(5, 2)),
        *(HammingIndex().compact(), HammingIndex(14, 8).compact()),
    ],
)
def test_hamming_index_matches_brute_force_radius_search(spark, index):
    rng = random.Random(0)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    bit_flips = (rng.sample(range(64), index.radius + n % 3 - 1) for n in range(1500))
    probes = [rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    dfs = (
        local_frame(
            spark,
            [(9, to_signed_int64(bits)) for bits in side],
            "width int, fingerprint bigint",
        )
        for side in (probes, indexed)
    )
    assert set(rows_of(index.neighbours(*dfs), "fingerprint", "neighbour")) == {
        (to_signed_int64(a), to_signed_int64(b))
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= index.radius
    }


def test_plan_limits_document_scans_for_large_benchmark():
    assert ContaminationConfig().plan(20_000) == (HammingIndex(), 1)
    assert ContaminationConfig().plan(1_200_000) == (HammingIndex().compact(), 3)


@pytest.mark.parametrize("max_index_rows", [2_000_000, 50_000, 2_000])
def test_finds_benchmark_items_of_any_length_at_any_offset(spark, max_index_rows):
    config = ContaminationConfig(max_index_rows=max_index_rows)
    lengths = [*range(1, 52), 300]
    items = [" ".join(f"q{length}w{n}" for n in range(length)) for length in lengths]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(13)]
    texts = [
        f"{generate_text(offset)} {items[item_id].upper().replace(' ', ',\n')} {generate_text(offset % 2 * 30)}"
        for item_id, offset in cases
    ]
    matches_df = find_contaminated_passages(
        texts_frame(spark, texts), benchmark_frame(spark, items), config
    )
    assert rows_of(matches_df, "doc_key.doc_id", "item_id", "similarity") == [
        (n, item_id, 1.0) for n, (item_id, _) in enumerate(cases)
    ]


def test_flags_edited_copies_but_not_half_items_or_shared_templates(spark):
    template = generate_text(40, 500)
    items = [generate_text(50, n) for n in range(40)]
    items += [f"{template} {generate_text(10, n)}" for n in range(60, 99)]
    edited = [
        f"{generate_text(n, 600)} {replace_words(items[n], 1, n)} {generate_text(20, 601)}"
        for n in range(40)
    ]
    clean = [
        items[0][: len(items[0]) // 2],
        f"{template} {generate_text(10, 602)}",
        generate_text(5000, 603),
        None,
    ]
    flagged_df = flag_contamination(
        texts_frame(spark, edited + clean), benchmark_frame(spark, items)
    )
    matches = rows_of(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "similarity"
    )
    assert len(matches) >= 38
    assert all(
        doc_id == item_id and 0.85 < similarity < 1
        for doc_id, item_id, similarity in matches
    )


def test_finds_all_quotes_just_above_similarity_threshold(spark):
    # The benchmark items and the edits applied to their quotes are synthetic.
    items = [
        [f"q{item_id}w{n}" for n in range(size)]
        for item_id, size in enumerate([*range(8, 70)] * 5)
    ]

    def get_shingles(words):
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    def generate_quotes(words):
        max_lost_shingles = (len(words) - 4) // 4
        yield from (
            words[max_lost_shingles:],
            words[:-max_lost_shingles],
            words[: -max_lost_shingles - 1],
        )
        for cost, edit in [(5, "changed"), (5, ""), (4, "added {}")]:
            n_segments = max_lost_shingles // cost + 1
            positions = {len(words) * n // n_segments for n in range(1, n_segments)}
            edited = (
                edit.format(word) if n in positions else word
                for n, word in enumerate(words)
            )
            yield " ".join(edited).split()

    quotes = [
        (item_id, quote)
        for item_id, words in enumerate(items)
        for quote in generate_quotes(words)
    ]
    texts = [
        " ".join([generate_text(n % 13), *quote, generate_text(20)])
        for n, (_, quote) in enumerate(quotes)
    ]
    expected = [
        (n, item_id)
        for n, (item_id, quote) in enumerate(quotes)
        if len(get_shingles(quote) & get_shingles(items[item_id]))
        >= 0.75 * len(get_shingles(items[item_id]))
    ]
    benchmark_df = benchmark_frame(spark, map(" ".join, items))
    matches_df = find_contaminated_passages(texts_frame(spark, texts), benchmark_df)
    actual = rows_of(matches_df, "doc_key.doc_id", "item_id")
    assert actual == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample_corpus):
    expected_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    flagged_df = queries.benchmark_leaks(spark, sample_corpus).filter("contaminated")
    assert rows_of(flagged_df, "doc_id") == sorted(
        connect_duckdb(sample_corpus).sql(expected_sql).fetchall()
    )
