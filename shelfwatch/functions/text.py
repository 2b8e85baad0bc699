"""Text normalisation and similarity functions."""

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Zero-width characters are preserved."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def normalize_digits(text: Column | str) -> Column:
    """Convert full-width digits to ASCII."""
    return F.translate(text, "０１２３４５６７８９", "0123456789")


def fold(text: Column | str) -> Column:
    """Build a match key that ignores width, case and spacing: NFKC, lowercase, no whitespace.

    Spark has no Unicode normalisation, so this uses a Python UDF that processes each distinct
    value once per Arrow batch.
    """

    @F.arrow_udf("string")
    def fold_text(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            "".join(unicodedata.normalize("NFKC", value).lower().split())
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return fold_text(text)


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams; empty for texts under three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
