"""End-to-end query tests: SQL parity, edge cases, empty tables and column name collisions."""

import pytest

from shelfwatch.llm import plain_sql, queries, recipe
from shelfwatch.llm.decontamination import drop_contaminated, flag_contamination
from shelfwatch.llm.deobfuscation import fit_character_model
from shelfwatch.llm.exact_dedup import drop_exact_copies
from shelfwatch.llm.language import fit_language_model, identify_languages
from shelfwatch.llm.licenses import scan_licenses
from shelfwatch.llm.line_dedup import drop_common_lines
from shelfwatch.llm.mixing import mix_sources
from shelfwatch.llm.near_dedup import drop_near_duplicates
from shelfwatch.llm.quality import QualityModel, drop_low_quality, score_quality
from shelfwatch.llm.toxicity import ToxicityModel, score_toxicity
from shelfwatch.llm.url_filter import RULE_SCHEMA, apply_url_rules
from shelfwatch.operators.frames import local_frame
from tests.llm.corpus import assert_matches_sql, edge_case_documents
from tests.support import assert_same_rows, rows_of

QUERIES_WITH_SQL = {
    "exact_copies": plain_sql.EXACT_DUPLICATES_SQL,
    "near_duplicates": plain_sql.NEAR_DUPLICATES_SQL,
    "common_lines": plain_sql.COMMON_LINES_SQL,
    "url_verdicts": plain_sql.URL_VERDICTS_SQL,
}
SCORERS = ["document_languages", "quality_scores", "toxicity_scores"]
QUERIES_WITHOUT_SQL = [*SCORERS, "source_mix", "benchmark_leaks", "license_notices"]


def items(docs_df):
    return docs_df.selectExpr(
        "doc_id AS item_id", "reverse(text) AS text", "words", "key"
    )


def url_rules(docs_df):
    return local_frame(docs_df.sparkSession, recipe.URL_RULES, RULE_SCHEMA)


# Operators that pass input columns through, each paired with the columns it adds or overwrites.
OPERATORS = {
    "language": (
        lambda df: identify_languages(df, fit_language_model(df)),
        ["lang_pred", "score", "rejected"],
    ),
    "quality": (
        lambda df: score_quality(df, QualityModel()),
        ["score", "n_passages", "key_passage"],
    ),
    "toxicity": (
        lambda df: score_toxicity(df, ToxicityModel(fit_character_model(df))),
        ["score"],
    ),
    "leaks": (
        lambda df: flag_contamination(df, items(df)),
        ["contaminated", "n_items", "item_id", "similarity"],
    ),
    "urls": (
        lambda df: apply_url_rules(df, url_rules(df)),
        ["host", "path", "rule", "verdict"],
    ),
    "lines": (drop_common_lines, ["text", "n_lines", "n_dropped"]),
    "licenses": (scan_licenses, ["notices"]),
    "mixing": (lambda df: mix_sources(df, recipe.assign_cyclic_weights(df)), ["epoch"]),
    "without low quality": (lambda df: drop_low_quality(df, QualityModel(), 0.7), []),
    "without copies": (drop_exact_copies, []),
    "without near copies": (drop_near_duplicates, []),
    "without leaks": (lambda df: drop_contaminated(df, items(df)), []),
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_corpus),
        QUERIES_WITH_SQL[name],
        sample_corpus,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(
    spark, awkward_corpus, large_tables, name
):
    result_df = getattr(queries, name)(spark, awkward_corpus)
    assert_matches_sql(result_df, QUERIES_WITH_SQL[name], awkward_corpus)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_one_result_per_edge_case_row(
    spark, awkward_corpus, large_tables, name
):
    result_df = getattr(queries, name)(spark, awkward_corpus)
    assert_same_rows(
        result_df.select("doc_id"), [row[:1] for row in edge_case_documents()]
    )
    rows = result_df.collect()
    assert len({row for row in rows if row.doc_id == 12}) == 1
    if name in SCORERS:
        assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
        assert {row.score for row in rows if row.doc_id in (0, 1, 2)} == {0}


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_despite_name_collisions(clashing_docs, name):
    operator, result_cols = OPERATORS[name]
    passthrough_cols = [
        column for column in clashing_docs.columns if column not in result_cols
    ]
    output_df = operator(clashing_docs)
    quoted_cols = [f"`{column}`" for column in passthrough_cols]
    assert output_df.columns == passthrough_cols + result_cols
    assert rows_of(output_df, *quoted_cols) == rows_of(clashing_docs, *quoted_cols)
