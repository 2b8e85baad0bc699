"""Tests for detecting license notices embedded in synthetic text."""

import textwrap

import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from shelfwatch.llm.licenses import LicenseScanConfig, scan_licenses
from tests.llm.corpus import connect_duckdb, generate_text, texts_frame
from tests.support import rows_of

LICENSE_TEXTS = dict(TEMPLATES)


def collect_notices(spark, texts, config=LicenseScanConfig()):
    scanned_df = scan_licenses(texts_frame(spark, texts), config)
    return [row.notices for row in scanned_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("padding", [0, 3000])
def test_detects_every_template_regardless_of_line_wrapping(spark, padding):
    wrapped = ["\n # ".join(textwrap.wrap(text.upper(), 30)) for _, text in TEMPLATES]
    texts = [
        f"{generate_text(padding, n)}\n{text}\n{generate_text(padding)}"
        for n, text in enumerate(wrapped)
    ]
    notices_by_doc = collect_notices(spark, texts)
    assert [
        [(n.license, n.differences) for n in notices] for notices in notices_by_doc
    ] == [[(license_id, [])] for license_id, _ in TEMPLATES]
    spans = [
        text[notices[0].start : notices[0].end]
        for text, notices in zip(texts, notices_by_doc)
    ]
    assert spans == [text.rstrip(".") for text in wrapped]


def test_handles_rewording_negation_and_multiple_licenses(spark):
    cases = {
        LICENSE_TEXTS["MIT"].replace("any person", "anybody"): ["MIT"],
        LICENSE_TEXTS["MIT"].replace("hereby granted", "hereby not granted"): [],
        LICENSE_TEXTS["GPL-3.0"].replace("version 3", "version 4"): [],
        "This is not licensed under the MIT License.": [],
        "Why not? Licensed under the MIT License.": ["MIT"],
        "All rights reserved. Parts under CC BY-NC-SA 4.0.": [
            ALL_RIGHTS_RESERVED,
            "CC-BY-NC-SA-4.0",
        ],
        "Under the MIT License, or under the ISC License.": ["MIT", "ISC"],
        "A driving license gives no rights of way.": [],
        None: [],
    }
    notices_by_doc = collect_notices(spark, cases)
    assert [
        [notice.license for notice in notices] for notices in notices_by_doc
    ] == list(cases.values())
    assert notices_by_doc[0][0].differences == ["-any", "-person", "+anybody"]


def test_custom_templates_require_a_cue(spark):
    templates = (("Made-Up-1.0", "Share this text with whoever waters your plants"),)
    with pytest.raises(ValueError, match="none of the cues"):
        LicenseScanConfig(templates)
    notices_by_doc = collect_notices(
        spark, [f"So: {templates[0][1]}!"], LicenseScanConfig(templates, ("water",))
    )
    assert [notice.license for notice in notices_by_doc[0]] == ["Made-Up-1.0"]


def test_detects_all_license_notices_in_sample_corpus(spark, sample_corpus):
    expected = connect_duckdb(sample_corpus).sql(
        f"""SELECT doc_id, string_agg(license, ' AND ' ORDER BY license) FROM documents JOIN (
                VALUES ('MIT', 'MIT License'), ('Apache-2.0', 'Apache License'),
                       ('GPL-3.0', 'GNU General'), ('CC-BY-NC-4.0', 'CC BY-NC'),
                       ('{ALL_RIGHTS_RESERVED}', 'All rights reserved')
            ) marks(license, mark) ON contains(text, mark) GROUP BY doc_id"""
    )
    notices_df = queries.license_notices(spark, sample_corpus).filter("n_notices > 0")
    assert rows_of(notices_df, "doc_id", "licenses") == sorted(expected.fetchall())
