"""Tests for validation rejects: every input row is either accepted or rejected, never both."""

from shelfwatch.pages.validation import normalize_variants, validate_records
from shelfwatch.plain_sql import plain_sql
from shelfwatch.sources.tables import read_table
from tests.support import assert_matches_sql


def test_each_dropped_page_has_one_reject_with_a_reason(spark, data_dir):
    rejects = normalize_variants(read_table(spark, data_dir, "raw_variants")).rejects
    dropped_pages_sql = f"""SELECT page_no FROM raw_variants
        EXCEPT SELECT page_no FROM ({plain_sql()["normalize_variants"]})"""
    assert_matches_sql(
        rejects.filter("reason != ''").select("page_no"), dropped_pages_sql, data_dir
    )
