"""Test the lenient HTML parser. All markup is synthetic, and much is deliberately malformed."""

import time

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.pages.markup import WHOLE_PAGE, Each, Fields, Page, Tag, Text, map_pages
from tests import by_hand


def read(html, rule):
    missing = []
    return rule.read(Page(html), WHOLE_PAGE, missing), missing


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<P CLASS="a x b">1</P>', "1"),
        ("<p title='a>b' class=x>1</p>", "1"),
        (
            '<p title="class=x">0</p><p class="xx">0</p><p class="X">0</p><p class = x>1</p>',
            "1",
        ),
        ('<p class="x"> a<b>b</b><br>&amp;lt;&#165;&nbsp;</p>', " ab&lt;¥\xa0"),
        (f'<p class="x">&#{"0" * 120}165;&#{"9" * 120};</p>', "¥\ufffd"),
        ('<p class="x">a<p>b</p>c</p>d', "abc"),
        ('<div><p class="x"><i>a</div>b', "a"),
        ('<p class="x">a</span>b', "ab"),
        ('<p class="x">1 < 2 <3</p>', "1 < 2 <3"),
        ('<!-- <p class="x">0</p> --><p class="x">a<!-- b -->c</p>', "ac"),
        ("<script>'<p class=x>0</p>'</script><p class=x>a<style>p{}</style></p>", "a"),
        ('<p class="x">a<!-- never closed</p>', "a"),
        ('<p class="x">a<img src="cut', "a"),
        ('<p class="x"/>a', ""),
        ("<p class=x title=/a/>b", "b"),
    ],
)
def test_extracts_text_of_first_match(html, text):
    assert read(html, Text(Tag("p", "x"))) == (text, [])


def test_distinguishes_direct_children_from_descendants():
    html = "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul><li>d</li>"
    assert read(html, Each(Tag("ul"), Tag("li", direct=True), giving=Text()))[0] == [
        "ab",
        "c",
    ]
    assert read(html, Each(Tag("ul"), Tag("li"), giving=Text()))[0] == ["ab", "b", "c"]


def test_reports_only_required_elements_as_missing():
    html = "<b class='x y'>1</b>"
    assert read(html, Text(Tag("b", "x", whole_class=True))) == (None, ["b.x"])
    either_field_rule = Fields(
        i=Text(Tag("i"), optional_beside="b"), b=Text(Tag("b"), optional_beside="i")
    )
    assert read(html, either_field_rule) == ({"i": None, "b": "1"}, [])
    assert read("", either_field_rule)[1] == ["i", "b"]
    assert read(html, Text(Tag("i")).or_else(Tag("b"))) == ("1", [])
    assert read(html, Each(Tag("li"), giving=Text())) == ([], [])
    assert read(html, Each(Tag("ul"), Tag("li"), giving=Text())) == (None, ["ul"])


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<P class='x y'>",
    '<div class="x" id="a>b">',
    "</div>",
    "<li>",
    "</li >",
    "<br>",
    "</br>",
    "<img class=x>",
    "<!-- <p> -->",
    "<script>a<b</p></script>",
    "<!DOCTYPE a>",
    "text",
    " ",
    "\n",
    "&amp;",
    "&#x3042;",
    "残り",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_matches_standard_library_parser(html):
    tree = by_hand.parse(html)
    for tag_name, css_class in [
        ("p", None),
        ("p", "y"),
        ("div", "x"),
        ("li", None),
        ("img", "x"),
    ]:
        expected = [node.text for node in tree.every(tag_name, css_class)]
        assert read(html, Each(Tag(tag_name, css_class), giving=Text()))[0] == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<div></p>", "<a b='", "<a ", "<!--", "<script>", "<"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    read(piece * 100_000, Text(Tag("div", "x")))
    assert time.process_time() - start_time < 5


def test_map_pages_limits_live_python_objects(spark):
    class TrackedList(list):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def parse_page(page):
        TrackedList.alive += 1
        return TrackedList([int(page.text(0)), TrackedList.alive])

    pages_df = spark.range(3000, numPartitions=1).selectExpr(
        "if(id % 7 > 0, '<p>' || id, NULL) html"
    )
    results = pages_df.select(
        map_pages("html", parse_page, pa.list_(pa.int32()))
    ).collect()
    assert [row and row[0] for (row,) in results] == [
        n if n % 7 else None for n in range(3000)
    ]
    assert max(row[1] for (row,) in results if row) < 300


def test_map_pages_limits_arrow_memory_for_large_pages(spark):
    def parse_page(page):
        return [
            int(page.text(0)),
            len(page.text(WHOLE_PAGE)),
            pa.total_allocated_bytes(),
        ]

    padding = "repeat(' ', if(id = 50, 2000000, 300000) - length(id))"
    pages_df = spark.range(100, numPartitions=1).selectExpr(
        f"'<p>' || id || '</p>' || {padding} html"
    )
    results = pages_df.select(
        map_pages("html", parse_page, pa.list_(pa.int64()))
    ).collect()
    expected = [[n, 2_000_000 if n == 50 else 300_000] for n in range(100)]
    assert [row[:2] for (row,) in results] == expected
    assert max(row[2] for (row,) in results) < 10_000_000
