"""Test product matching and co-watching against brute-force pairwise comparisons."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shelfwatch.matching import queries, similar_names
from shelfwatch.matching.match_model import match_listings
from shelfwatch.matching.similar_names import find_similar_item_names
from shelfwatch.plain_sql import plain_sql
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import read_table
from shelfwatch.watching.affinity import co_watched_targets
from tests.by_hand import fold
from tests.support import (
    area_under_roc,
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    rows_of,
    make_small_store,
    stages_of,
)


def test_product_families_match_brute_force(spark, data_dir):
    match_keys = {}
    for platform_id, item_id, name, brand, _, url in fetch_rows(
        data_dir, "FROM shop_items"
    ):
        row_keys = [
            ("url", url),
            ("name", fold(brand), fold(name)),
            ("id", fold(brand), item_id),
        ]
        match_keys.setdefault((platform_id, item_id), set()).update(
            key for key in row_keys if key[-1]
        )
    family_by_item = {item: {item} for item in match_keys}
    for a, b in combinations(match_keys, 2):
        if match_keys[a] & match_keys[b]:
            merged = family_by_item[a] | family_by_item[b]
            family_by_item.update(dict.fromkeys(merged, merged))
    expected = [
        (
            *item,
            *min(members),
            len(members),
            len({platform_id for platform_id, _ in members}),
        )
        for item, members in family_by_item.items()
    ]
    assert_same_rows(queries.product_families(spark, data_dir), expected)


def compute_expected_similar_pairs(item_rows, threshold):
    items = {}
    for platform_id, item_id, name, brand, *_ in sorted(item_rows):
        trigrams = {
            fold(name)[start : start + 3] for start in range(len(fold(name)) - 2)
        }
        items.setdefault((platform_id, item_id), (fold(brand), trigrams))
    return [
        (*a, *b, len(trigrams & other_trigrams) / len(trigrams | other_trigrams))
        for (a, (brand, trigrams)), (b, (other_brand, other_trigrams)) in combinations(
            items.items(), 2
        )
        if brand == other_brand
        and trigrams
        and len(trigrams & other_trigrams) >= threshold * len(trigrams | other_trigrams)
    ]


def test_similar_names_match_brute_force(spark, data_dir):
    expected = compute_expected_similar_pairs(
        fetch_rows(data_dir, "FROM shop_items"), Fraction(7, 10)
    )
    assert_same_rows(queries.similar_item_names(spark, data_dir), expected)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(2, 5)])
def test_finds_all_similar_pairs_with_small_alphabet(spark, threshold):
    rng = random.Random(0)
    names = ["".join(rng.choices("abc", k=rng.randrange(2, 30))) for _ in range(250)]
    rows = [
        {"item_id": str(n), "name": name} for n, name in enumerate(names + names[:20])
    ]
    items_df = make_small_store(spark, items=rows).items
    expected = compute_expected_similar_pairs(items_df.collect(), threshold)
    assert_same_rows(find_similar_item_names(items_df, threshold), expected)


def test_match_model_generalizes_to_held_out_and_unlinked_pairs(spark, sample_data):
    """Use the style code in the sample names as ground truth; it is not an explicit model input."""
    data_dir = str(sample_data / "sf0.1")
    names = fetch_rows(
        data_dir, "SELECT platform_id, item_id, min(name) FROM shop_items GROUP BY ALL"
    )
    style_codes = {
        (p, i): re.findall(r"[a-z][0-9]{4}", fold(name))[:1] for p, i, name in names
    }
    pairs_pdf = queries.item_match_model(spark, data_dir).toPandas()
    pairs_pdf["same"] = [
        style_codes[row[:2]] == style_codes[row[2:4]]
        for row in pairs_pdf.itertuples(index=False)
    ]
    for eval_pdf in (pairs_pdf[pairs_pdf.held_out], pairs_pdf[~pairs_pdf.linked]):
        assert area_under_roc(eval_pdf.same, eval_pdf.match_probability) >= 0.9


def test_match_model_computes_variant_overlap_for_same_name_and_same_url_pairs(spark):
    items = [
        {"item_id": "1", "url": "https://shop.example/1"},
        {"item_id": "2", "url": "https://shop.example/2"},
        {
            "item_id": "3",
            "url": "https://shop.example/1",
            "name": "外套",
            "brand": "Other",
        },
    ]
    specs = [
        {"item_id": item_id, "color": f"{item_id}-{n}"}
        for item_id in "12"
        for n in range(50)
    ]
    pairs_df = match_listings(make_small_store(spark, specs=specs, items=items))
    columns = (
        "item_id",
        "other_item_id",
        "name_similarity",
        "color_overlap",
        "size_overlap",
    )
    assert rows_of(pairs_df, *columns) == [("1", "2", 1, 0, 1), ("1", "3", 0, 0, 0)]


def test_match_model_scores_all_pairs_sharing_a_style_code(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    items_by_style = {}
    for platform_id, item_id, name, brand, *_ in fetch_rows(
        data_dir, "FROM shop_items"
    ):
        if style_match := re.search(r"([a-z]{4,})[^a-z].*?([a-z][0-9]{4})", fold(name)):
            items_by_style.setdefault((fold(brand), *style_match.groups()), set()).add(
                (platform_id, item_id)
            )
    expected = {
        (*a, *b)
        for items in items_by_style.values()
        for a, b in combinations(sorted(items), 2)
    }
    pairs_df = queries.item_match_model(spark, data_dir)
    scored_pairs = rows_of(
        pairs_df, "platform_id", "item_id", "other_platform_id", "other_item_id"
    )
    assert expected and not expected - set(scored_pairs)


def test_match_model_scores_all_pairs_in_large_blocks(spark):
    blocks = [
        [{"item_id": f"a{n}", "name": "Coat"} for n in range(300)],
        [{"item_id": f"b{n}", "name": "帯"} for n in range(20)],
        [
            {"item_id": f"c{n}", "name": str(n), "url": "https://shop.example/c"}
            for n in range(20)
        ],
        [{"item_id": "d", "name": str(n), "platform_id": n} for n in range(20, 40)],
    ]
    blocks = [
        [{"platform_id": 1, "url": "", **item} for item in block] for block in blocks
    ]
    keys = [
        sorted((item["platform_id"], item["item_id"]) for item in block)
        for block in blocks
    ]
    pairs_df = match_listings(
        make_small_store(spark, items=[item for block in blocks for item in block])
    )
    scored_pairs = rows_of(
        pairs_df, "platform_id", "item_id", "other_platform_id", "other_item_id"
    )
    assert scored_pairs == sorted(
        (*a, *b) for block in keys for a, b in combinations(block, 2)
    )


def generate_named_items(count, name_length):
    rng = random.Random(0)
    names = ("".join(rng.choices("abcdefg", k=name_length)) for _ in range(count))
    return [
        {"item_id": str(n), "name": name, "url": ""} for n, name in enumerate(names)
    ]


def test_spurious_candidate_pairs_are_not_materialized(spark, monkeypatch):
    pair_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "other_name_key" in materialized_df.columns:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(similar_names, "materialize", materialize_spy)
    items_df = make_small_store(spark, items=generate_named_items(400, 20)).items
    threshold = Fraction(2, 5)
    expected = compute_expected_similar_pairs(items_df.collect(), threshold)
    assert_same_rows(find_similar_item_names(items_df, threshold), expected)
    assert max(pair_counts) < 400


def test_finds_all_similar_pairs_when_trigrams_outnumber_signature_bits(spark):
    items_df = make_small_store(spark, items=generate_named_items(30, 500)).items
    threshold = Fraction(3, 5)
    expected = compute_expected_similar_pairs(items_df.collect(), threshold)
    assert 0 < len(expected) < 30 * 29 / 2
    assert_same_rows(find_similar_item_names(items_df, threshold), expected)


def test_trigram_block_pairs_are_scored_once_and_not_shuffled(spark):
    # Synthetic names that share only the two trigrams of "coat".
    names = (
        "coat" + "".join(chr(0x4E00 + 8 * n + k) for k in range(8)) for n in range(300)
    )
    items = [
        {"item_id": f"{n:03}", "name": name, "url": ""} for n, name in enumerate(names)
    ]
    with stages_of(spark) as stages:
        pairs_df = match_listings(make_small_store(spark, items=items))
    expected = list(combinations((item["item_id"] for item in items), 2))
    assert rows_of(pairs_df, "item_id", "other_item_id") == expected
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(expected) / 4


@pytest.mark.parametrize("long_list", [1, 6])
def test_co_watched_targets_are_independent_of_long_list_threshold(
    spark, data_dir, long_list
):
    actual_df = co_watched_targets(
        read_table(spark, data_dir, "watch_lists"), long_list=long_list
    )
    assert_matches_sql(actual_df, plain_sql()["co_watched_targets"], data_dir)
