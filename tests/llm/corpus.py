"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from shelfwatch.llm.tables import SCHEMAS
from shelfwatch.operators.frames import local_frame
from tests.support import assert_same_rows

SYLLABLES = "ta ne ri so lu ka mi po de an st er".split()
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score row doc_key verdict host rule words key block cells word node component size epoch"
    " lines dropped n_lines notices similarity text_sha256 stratum copies label _rank a.b"
).split()


def generate_text(n_words, seed=0, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, n_edits, seed=0):
    """Return the text with `n_edits` randomly selected words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def texts_frame(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return local_frame(spark, enumerate(texts), "doc_id bigint, text string")


def labelled_frame(spark, rows):
    return local_frame(spark, rows, "text string, label int")


def edge_case_documents():
    """Return rows with nulls in each column, blank and very long texts, duplicate rows and IDs."""
    footer = "This made-up footer stands under many of the pages."
    texts = [
        None,
        "",
        " \t\n",
        "12 34 !?",
        "one",
        "ONE",
        "Ä b",
        "ä B",
        "😀 日本語\0",
        "x" * 50_000,
    ]
    texts += [generate_text(30_000), generate_text(30_000) + " more"]
    texts += [
        f"{generate_text(40, n)}\n {footer.upper()}\r\n{footer}" for n in range(1, 30)
    ]
    texts += [replace_words(generate_text(90, 99), n % 4, n) for n in range(8)]
    languages = (None, "aa", "bb")
    sources = (None, "", "Z", "a", "é")
    rows = [
        (n, text, languages[n % 3], sources[n % 5], n or None)
        for n, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, text, None, None, None)
        for text in (None, texts[4], texts[12], generate_text(9, 77))
    ]
    return (
        rows
        + rows[:2]
        + rows[12:14] * 2
        + null_id_rows
        + [(13, generate_text(20, 78), "aa", "a", 0)]
    )


def write_tables(spark, folder, **rows_by_table):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = local_frame(spark, rows_by_table.get(name, []), schema).toArrow()
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
    return connection


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())
