"""Tests that each corpus pipeline stage removes exactly the documents it should."""

import pytest

import corpus_pipeline
from shelfwatch.llm.tables import read_corpus_table
from shelfwatch.sources.files import materialize
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    replace_words,
    write_tables,
)
from tests.support import rows_of


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean = {n: generate_text(150, n) for n in range(60)}
    low_quality = {
        n: generate_text(150, n).upper().replace(" ", "!! ") for n in range(100, 120)
    }
    benchmark_item = generate_text(30, 999)
    injected = {
        -1: clean[0],
        201: replace_words(clean[1], 1),
        202: f"{generate_text(99, 202)} {benchmark_item}",
    }
    texts = clean | low_quality | injected
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (n, text, "aa", "ab"[n % 2], len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n in clean), 0) for n in clean | low_quality],
        benchmark=[(1, benchmark_item)],
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    remaining_ids = set(texts)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [low_quality, [-1], [201], [202]], strict=True
    ):
        schema = docs_df.schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining_ids.difference_update(removed_ids)
        assert docs_df.schema == schema
        assert rows_of(docs_df, "doc_id", "text") == [
            (n, texts[n]) for n in sorted(remaining_ids)
        ]
    assert rows_of(mix_stage(spark, docs_df, data_dir).groupBy("source").count()) == [
        ("a", 20),
        ("b", 40),
    ]


def test_edge_case_rows_are_unmodified_and_unique_per_epoch(spark, awkward_corpus):
    mixed_rows = rows_of(corpus_pipeline.run(spark, awkward_corpus))
    assert mixed_rows and len(set(mixed_rows)) == len(mixed_rows)
    assert {row[:-1] for row in mixed_rows} <= set(edge_case_documents())


@pytest.mark.parametrize("name", ["near_dedup", "decontamination"])
def test_stage_returns_same_rows_with_large_tables(
    spark, awkward_corpus, request, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = read_corpus_table(spark, awkward_corpus, "documents")
    expected = rows_of(stage(spark, docs_df, awkward_corpus))
    request.getfixturevalue("large_tables")
    assert (
        rows_of(stage(spark, docs_df, awkward_corpus)) == expected
        and len(expected) < docs_df.count()
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
