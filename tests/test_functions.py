"""Test column expressions on fixed cases and against a Python reference on random strings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import nan_to_null, parse_decimal, parse_integer
from shelfwatch.functions.text import WHITE_SPACE, fold, strip, trigrams
from shelfwatch.functions.times import seconds_between, week_start
from shelfwatch.functions.urls import normalize_url
from shelfwatch.operators.frames import local_frame
from tests import by_hand


def apply(spark, function, values, data_type="string"):
    df = local_frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def generate_random_texts(*choices, count=3000):
    random_choice = random.Random(0).choice
    return ["".join(map(random_choice, choices)) for _ in range(count)]


def test_strip_trims_whitespace_and_preserves_zero_width_characters(spark):
    assert len(WHITE_SPACE) == 29
    texts = [
        f"{WHITE_SPACE}a b{WHITE_SPACE}",
        "\N{ZERO WIDTH SPACE}a",
        WHITE_SPACE,
        None,
    ]
    assert apply(spark, strip, texts) == ["a b", "\N{ZERO WIDTH SPACE}a", "", None]


@pytest.mark.parametrize(
    ("function", "plain"),
    [(parse_decimal, by_hand.number), (parse_integer, by_hand.integer)],
)
def test_numbers_are_parsed_strictly(spark, function, plain):
    fragments = [
        "",
        "",
        "",
        "1",
        "0",
        "+",
        "-",
        ".",
        "e",
        "999",
        "2147483648",
        "d",
        "NaN",
        "５",
        "\n",
    ]
    texts = generate_random_texts(*[fragments] * 5)
    assert apply(spark, function, texts) == [plain(text) for text in texts]


def test_nan_becomes_null(spark):
    assert apply(spark, nan_to_null, [float("nan"), 1.5, None], "double") == [
        None,
        1.5,
        None,
    ]


def test_normalize_url_examples(spark):
    cases = {
        "http://example.com": "http://example.com/",
        " HTTP://Example.COM:80?Q=A#B\n": "http://example.com/?Q=A#B",
        "https://example.com:80//A:443": "https://example.com:80//A:443",
        "not_a_url": None,
        "ftp://example.com/": None,
        "https://user@example.com/": None,
        "https://example.com/a\N{IDEOGRAPHIC SPACE}b": None,
    }
    assert apply(spark, normalize_url, cases) == list(cases.values())


def test_normalize_url_matches_reference_and_is_idempotent(spark):
    texts = generate_random_texts(
        ["http", "HTTPS", " https", "httpſ"],
        ["://", "://", "://", ":/"],
        ["a.Example", "-", "B", "", "é"],
        ["", "", ":80", ":443", ":4430", ":", ":8x"],
        ["", "/", "//A", "?", "#É", "x", "/\u200b\u180e"] * 9
        + [f"/a{c}b" for c in WHITE_SPACE],
    )
    normalized = apply(spark, normalize_url, texts)
    assert normalized == [by_hand.url(text) for text in texts]
    assert apply(spark, normalize_url, normalized) == normalized


def test_fold_normalizes_width_case_and_whitespace(spark):
    texts = [
        "ＡＢ\u3000c",
        "ab C",
        "ﾌﾞﾗｯｸ",
        "e\N{COMBINING ACUTE ACCENT}",
        "",
        None,
        "ab C",
    ]
    assert apply(spark, fold, texts) == ["abc", "abc", "ブラック", "é", "", None, "abc"]


def test_trigrams_use_unicode_code_points(spark):
    texts = generate_random_texts(*[["", "a", "b", "😀", "\n"]] * 6, count=300)
    expected = [
        list(dict.fromkeys(t[i : i + 3] for i in range(len(t) - 2))) for t in texts
    ]
    assert apply(spark, trigrams, texts) == expected


def test_time_functions_ignore_dst_in_session_time_zone(spark):
    dst_gap_time = dt.datetime(2025, 3, 9, 2, 30)
    end_time = dt.datetime(2025, 3, 9, 23, 30, 0, 1)
    times_df = local_frame(
        spark, [(dst_gap_time, end_time)], "a timestamp_ntz, b timestamp_ntz"
    )
    row = times_df.select(seconds_between("a", "b"), week_start("b")).first()
    assert tuple(row) == (21 * 3600 + 1e-6, dt.date(2025, 3, 3))
