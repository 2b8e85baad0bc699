"""Tests that Bloom filter joins match regular joins while shuffling few unmatched rows."""

import pytest

from shelfwatch.llm.sieve import bloom_filter_join, split_by_keys
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return the skewed left side: a third of the rows have key 0, and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    return spark.range(9000).selectExpr(key_expr, "id")


@pytest.fixture
def table(spark):
    """Return the right side: every tenth key, with some duplicate and null keys."""
    return spark.range(1000).selectExpr(
        "nullif(id % 900 * 10, 10) AS key", "id AS mark"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_words", [1, 40, 1 << 20])
def test_matches_regular_join_for_any_filter_size(
    rows, table, large_tables, how, max_words
):
    joined_df = bloom_filter_join(rows, table, "key", how, max_words=max_words)
    expected_df = rows.join(table, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df.collect())


def test_filter_has_no_false_negatives_and_few_false_positives(rows, table):
    candidates_df, unmatched_df = split_by_keys(rows, table, "key", words=250)
    assert unmatched_df.join(table, "key", "left_semi").isEmpty()
    assert (
        candidates_df.join(table, "key", "left_anti").dropna().count()
        < 0.02 * unmatched_df.count()
    )


def test_anti_join_with_empty_table_keeps_all_rows(rows, table, large_tables):
    assert bloom_filter_join(rows, table.limit(0), "key", "left_anti").count() == 9000
