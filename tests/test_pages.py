"""Tests for parsing captured pages into observations and rejects."""

from collections import Counter, defaultdict
from contextlib import suppress
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.frames import empty_frame
from shelfwatch.pages import queries
from shelfwatch.pages.diagnostics import archive_pages
from shelfwatch.pages.quarantine import PageIngestion
from shelfwatch.pages.reading import read_pages
from shelfwatch.pages.relearning import propose_selectors, with_fallback_selectors
from shelfwatch.pages.shops import BUILT_IN, Runway
from shelfwatch.pages.sightings import extract_field_matches
from shelfwatch.sources.files import materialize
from shelfwatch.sources.tables import read_table
from tests import by_hand
from tests.sample_pages import runway_page, zozotown_page
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_capture_frame,
    rows_of,
    make_small_store,
    stages_of,
)

ONE_VARIANT = [("Red", [("M", "残り5点")])]


def test_both_layouts_produce_the_same_observation_schema(spark):
    captures = make_capture_frame(
        spark,
        {
            "target": "0123",
            "html": runway_page([("Red", [("M", "SOLD OUT"), ("L", "残り5点")])]),
        },
        {
            "platform": "zozotown",
            "target": "http://example.com",
            "html": zozotown_page(
                [("Red", [("M", "在庫なし"), ("L", "残り3点")])], "800", "1,000"
            ),
        },
    )
    shops = BUILT_IN.register(Runway(url_prefix="https://shop.example/i/"))
    observations = read_pages(
        captures, empty_frame(spark, schemas.RUNS), shops
    ).observations
    columns = ["item_id", "size", *schemas.STATE_FIELDS, "url"]
    assert rows_of(observations, *columns) == [
        ("0123", "L", 1000.0, 1000.0, 5, True, "https://shop.example/i/0123"),
        ("0123", "M", 1000.0, 1000.0, None, False, "https://shop.example/i/0123"),
        ("12345", "L", 1000.0, 800.0, 3, True, "http://example.com/"),
        ("12345", "M", 1000.0, 800.0, None, False, "http://example.com/"),
    ]


def test_corrupt_text_does_not_fail_the_job(spark):
    """The page deliberately contains an oversized numeric HTML entity and invalid UTF-8."""
    page = runway_page(ONE_VARIANT, name=f"&#{'9' * 5000};", brand="@")
    captures = make_capture_frame(spark, {"html": page}).withColumn(
        "html", F.expr("replace(html, '@', string(X'80'))")
    )
    parsed = read_pages(captures, empty_frame(spark, schemas.RUNS))
    assert rows_of(parsed.observations, "name", "brand") == [("\ufffd", "\ufffd")]


def test_observations_match_reference(spark, data_dir):
    expected = [
        row for page in by_hand.read_pages(data_dir) for row in page.observations
    ]
    assert_same_rows(queries.pages_to_observations(spark, data_dir), expected)


def test_rejects_match_reference(spark, data_dir):
    pages = by_hand.read_pages(data_dir)
    rejects = queries.page_quarantine(spark, data_dir)
    expected = [
        (p.capture_id, p.run_id, p.platform, p.target, p.stage)
        for p in pages
        if p.stage
    ]
    assert_same_rows(rejects.filter("error != ''").drop("error"), expected)


@pytest.mark.parametrize("platform", by_hand.BUILT_IN)
def test_raw_variants_match_reference(spark, data_dir, platform):
    expected = []
    for capture in by_hand.distinct_captures(data_dir):
        with suppress(by_hand.PageRejectedError):
            variants = (
                by_hand.raw_variants(capture) if capture.platform == platform else []
            )
            expected += [
                (capture.capture_id, *(v for v in r if v is not None)) for r in variants
            ]
    assert_same_rows(getattr(queries, f"extract_{platform}")(spark, data_dir), expected)


def test_dispatch_supports_a_custom_platform(spark, data_dir):
    expected = [
        (
            page.capture_id,
            page.platform,
            {None: "loaded", "dispatch": "unregistered"}.get(page.stage, "rejected"),
            len(page.observations),
            sum(row[-3] for row in page.observations),
            min((row[-5] for row in page.observations), default=None),
        )
        for page in by_hand.read_pages(
            data_dir, platforms=[*by_hand.BUILT_IN, "minishop"]
        )
    ]
    assert_same_rows(queries.platform_dispatch(spark, data_dir), expected)
    assert BUILT_IN.names == list(by_hand.BUILT_IN)


def test_failing_targets_match_reference(spark, data_dir):
    stages_by_target = defaultdict(lambda: defaultdict(list))
    for page in by_hand.read_pages(data_dir):
        stages_by_target[page.platform, page.target][page.run_id].append(page.stage)
    expected = []
    for target, runs in stages_by_target.items():
        last_success = max(
            (run_id for run_id in runs if None in runs[run_id]), default=None
        )
        failed_runs = [
            run_id for run_id in runs if last_success is None or run_id > last_success
        ]
        if len(failed_runs) >= 2:
            expected.append(
                (*target, last_success, len(failed_runs), runs[max(failed_runs)][-1])
            )
    assert_same_rows(queries.failing_targets(spark, data_dir), expected)


def test_replay_report_matches_reference(spark, data_dir):
    page_pairs = zip(
        by_hand.read_pages(data_dir), by_hand.read_pages(data_dir, fixed=True)
    )
    expected = [
        (
            old.capture_id,
            old.run_id,
            old.platform,
            old.stage,
            new.stage,
            len(new.observations),
        )
        for old, new in page_pairs
        if old.stage
    ]
    assert_same_rows(queries.quarantine_replay(spark, data_dir), expected)


def test_relearned_selectors_recover_redesigned_pages_exactly_once(spark, tmp_path):
    def make_capture(item, run_id, redesigned):
        html = runway_page(ONE_VARIANT, price=f"{item}00", name=f"Coat {item}")
        if redesigned:
            html = html.replace("item_detail_productname", "title").replace(
                "proper", "cost"
            )
        return {
            "target": item,
            "run_id": run_id,
            "html": f'<b class="ad">Coat 1</b>{html}',
        }

    old_pages = [make_capture(item, 100, False) for item in "12"]
    new_pages = [make_capture(item, 101, True) for item in "123"]
    captures = make_capture_frame(spark, *old_pages, *new_pages, {"html": None})
    store = make_small_store(spark, items=[{"item_id": "3", "name": "Coat 3"}])
    proposals = propose_selectors(captures, store)
    assert rows_of(
        proposals, "field", "tag", "css_class", "products", "first_run_id"
    ) == [
        ("name", "h1", "title", 3, 101),
        ("regular_text", "p", "cost", 2, 101),
    ]

    runs = empty_frame(spark, schemas.RUNS)
    patched_shops = with_fallback_selectors(BUILT_IN, proposals)
    ingestion = PageIngestion(spark, str(tmp_path))
    ingestion.take(captures, runs)
    assert ingestion.rejects.read().count() == 4
    for expected_count in (4, 1):
        assert ingestion.replay(captures, runs, patched_shops).count() == expected_count
        assert rows_of(ingestion.rejects.read(), "capture_id", "stage") == [
            (6, "acquire")
        ]
        assert rows_of(
            ingestion.recovered.read(), "run_id", "as_of", "current_price"
        ) == [
            (101, timestamp_at(3), 100.0),
            (101, timestamp_at(4), 200.0),
            (101, timestamp_at(5), 300.0),
        ]


def test_relearns_selectors_for_nested_fields_and_lists(spark):
    original_classes = {
        ("runway", "colors"): "shopping_area_ul_01",
        ("runway", "colors.sizes"): "shopping_area_ul_02",
        ("zozotown", "colors"): "p-goods-information-action",
        ("zozotown", "colors.color"): "txt p-goods-add-cart__color",
        ("zozotown", "colors.sizes.stock_text"): "p-goods-add-cart-stock",
        (
            "zozotown",
            "id_cells",
        ): "p-goods-information-spec-horizontal-list__description",
    }
    colors = [*ONE_VARIANT, ("Blue", [("S", "残り1点"), ("M", "残り2点")])]
    layouts = {"runway": runway_page(colors), "zozotown": zozotown_page(colors)}
    before, after = [], []
    for n, ((platform, _), css_class) in enumerate([*original_classes.items()] * 2):
        target = str(n) if platform == "runway" else f"https://shop.example/{n}"
        page = {"platform": platform, "target": target}
        html = layouts[platform]
        before.append({**page, "html": html})
        after.append(
            {**page, "html": html.replace(css_class, f"new{n % 6}"), "run_id": 101}
        )
    captures = make_capture_frame(spark, *before, *after)
    proposals = propose_selectors(captures, make_small_store(spark))
    expected = [(*field, f"new{n}") for n, field in enumerate(original_classes)]
    assert rows_of(proposals, "platform", "field", "css_class") == expected

    patched_shops = with_fallback_selectors(BUILT_IN, proposals)
    observations = read_pages(
        captures, empty_frame(spark, schemas.RUNS), patched_shops
    ).observations
    sku_counts = Counter(
        rows_of(observations, "url", "item_id", "color", "size", "inventory")
    )
    assert len(sku_counts) == 3 * len(before) and set(sku_counts.values()) == {2}


def test_missing_field_candidates_use_first_element_per_tag_and_class(spark):
    html = """<p class="item_detail_brandname">Acme</p>
        <h2 class="a b">Coat <i>&amp; belt</i></h2><h2 class="b c">Hat"""
    matches = extract_field_matches(
        make_capture_frame(spark, {"html": html}), BUILT_IN, materialize
    )
    assert rows_of(matches.filter("field = 'brand'"), "tag", "text") == [(None, "Acme")]
    assert rows_of(matches.filter("field = 'name'"), "tag", "css_class", "text") == [
        ("h2", "a", "Coat & belt"),
        ("h2", "b", "Coat & belt"),
        ("h2", "c", "Hat"),
        ("p", "item_detail_brandname", "Acme"),
    ]


def test_field_matching_does_not_shuffle_page_elements(spark):
    html = runway_page(ONE_VARIANT).replace("item_detail_productname", "title")
    padded = {"capture_id": 1, "html": html + '<b class="filler">x</b>' * 2000}
    with stages_of(spark) as stages:
        matches = extract_field_matches(
            make_capture_frame(spark, padded, padded), BUILT_IN, materialize
        )
        actual = rows_of(matches, "field", "css_class", "text")
    assert actual.count(("name", "filler", "x")) == 1
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 500


def test_relearns_changed_heading_selector_from_sample_pages(spark, sample_data):
    proposals = queries.selector_relearning(spark, str(sample_data / "sf0.01"))
    actual = rows_of(proposals, "platform", "field", "tag", "css_class")
    assert actual == [("zozotown", "name", "h1", "p-goods-title")]


def test_page_archive_deduplicates_bodies_and_flags_unchanged_pages(spark, data_dir):
    fetched = [c for c in by_hand.distinct_captures(data_dir) if c.html is not None]
    first_id_by_html = {
        capture.html: capture.capture_id for capture in reversed(fetched)
    }
    expected, latest = [], {}
    for capture in sorted(fetched, key=lambda c: (c.run_id, c.capture_id)):
        previous_id, previous_html = latest.get(
            (capture.platform, capture.target), (None, None)
        )
        body_info = first_id_by_html[capture.html], len(capture.html.encode())
        expected.append(
            (capture.capture_id, *body_info, previous_id, previous_html == capture.html)
        )
        latest[capture.platform, capture.target] = capture.capture_id, capture.html
    assert_same_rows(queries.unchanged_pages(spark, data_dir), expected)
    bodies = archive_pages(read_table(spark, data_dir, "page_captures")).bodies
    assert_same_rows(bodies.select("html", "body_capture_id"), first_id_by_html.items())


def test_layout_drift_matches_reference(spark, data_dir):
    page_counts = Counter()
    hits = defaultdict(Counter)
    for capture in by_hand.distinct_captures(data_dir):
        if capture.html:
            run_key = capture.platform, capture.run_id
            page_counts[run_key] += 1
            hits[run_key].update(
                {t for n in by_hand.parse(capture.html).every() for t in n.classes}
            )
    expected = [
        (
            *new,
            token,
            old[1],
            page_counts[new],
            hits[new][token],
            page_counts[old],
            hits[old][token],
        )
        for old, new in pairwise(sorted(page_counts))
        for token in hits[old] | hits[new]
        if old[0] == new[0]
        and abs(
            Fraction(hits[new][token], page_counts[new])
            - Fraction(hits[old][token], page_counts[old])
        )
        >= Fraction(1, 10)
    ]
    assert_same_rows(queries.layout_drift(spark, data_dir), expected)
