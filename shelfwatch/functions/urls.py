"""URL validation and normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import strip

_ORIGIN_PATTERN = r"\A(?i:https?)://[A-Za-z0-9.-]++(?::[0-9]++)?+"
# The complement of `text.WHITE_SPACE`. Java matches a property far faster than a character list.
_NOT_WHITE_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
_URL_PATTERN = rf"{_ORIGIN_PATTERN}(?:[/?#]{_NOT_WHITE_SPACE}*+)?\z"
_DEFAULT_PORT_PATTERN = r"\A(?:(http://[^:]++):80|(https://[^:]++):443)\z"


def normalize_url(text: Column | str) -> Column:
    """Return the canonical form of an HTTP(S) URL, or null if it is invalid.

    Lowercases the scheme and host, drops a default port and replaces an empty path with `/`.
    The path, query and fragment are otherwise unchanged.
    """
    url = strip(text)
    origin = F.translate(
        F.regexp_extract(url, _ORIGIN_PATTERN, 0),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.when(
        url.rlike(_URL_PATTERN),
        F.concat(
            F.regexp_replace(origin, _DEFAULT_PORT_PATTERN, "$1$2"),
            F.regexp_replace(url, f"{_ORIGIN_PATTERN}/?", "/"),
        ),
    )
