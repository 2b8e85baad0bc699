"""Fixtures providing data directories and DataFrames with edge-case rows."""

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import columns
from tests.llm.corpus import (
    CLASHING_NAMES,
    edge_case_documents,
    generate_text,
    texts_frame,
    write_tables,
)

URLS = [
    *(None, "", "example.com/en/", "://", "http://com", "http://com/", "http://xcom/"),
    *(
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://example.com/EN/",
        "http://a.example.com/en/",
    ),
    *(
        "http://example.com:80/en/",
        "http://notexample.com/en/",
        "http://example.com?x=/en/",
    ),
    *(
        "http://Ä.net/es/\n",
        "http://a.net/es",
        "http://a.org/x.net/fr/",
        "a://b.net/fr/://c",
    ),
    "http://a.net/fr/" + "long/" * 20_000,
]


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    labels = [(n, (1, 0, 1, None)[n % 4], (0, 0, 1, None, 7)[n % 5]) for n in range(60)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=edge_case_documents(),
        labels=labels + labels[:20] + [(None, 0, 1)],
        benchmark=[
            (1, generate_text(40, 3)),
            (1, generate_text(40, 3)),
            (None, generate_text(40, 4)),
            (2, None),
            (3, ""),
        ],
        pages=[(n or None, url, None) for n, url in enumerate(URLS)] * 2,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def clashing_docs(spark):
    """Return two distinct documents with extra columns for testing column name collisions.

    Each extra column contains its own name as a literal.
    """
    extra_columns = [*CLASHING_NAMES, "lang", "source", "url"]
    docs = texts_frame(spark, [generate_text(50, 1), generate_text(50, 2)])
    return docs.select("*", *(F.lit(name).alias(name) for name in extra_columns))


@pytest.fixture
def large_tables(monkeypatch, without_broadcast):
    """Force operators to use the large-table join strategy for their lookup tables."""
    monkeypatch.setattr(columns, "SMALL_TABLE_BYTES", -1)
