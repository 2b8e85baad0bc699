"""URL filtering with a table of allow and block patterns.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least
frequent in the input URLs. Each URL is joined to candidate rules on its tokens, and only those
rules' regular expressions are evaluated, so the cost does not grow with the total number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import (
    ascii_lower,
    broadcast_or_salted_join,
    pack_row,
    unpack_row,
)
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.sources.files import Materializer, materialize, scratch

RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token is complete unless a wildcard or the open end of the path prefix could extend it.
_COMPLETE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL's tokens and used as the index key for rules with no complete token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` based on each row's `url`.

    The host follows the first `://`, with A to Z lowercased; the path follows it up to `?` or
    `#`. A rule (`RULE_SCHEMA`) matches its host and all subdomains if its path is a prefix of the
    URL's. In both host and path, `*` is a wildcard. The longest rule wins; ties prefer `block` over
    `allow`, then the rule that sorts last. If no rule matches, the verdict is `default`.

    A null URL or one without `://` has an empty host and path and matches no rule. Rules without a
    host or verdict are ignored, and a null path matches all paths. Duplicate rows get identical
    results, empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    url = F.coalesce("url", F.lit(""))
    host = ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host")
    parsed = pack_row(pages, host, F.regexp_extract(url, _URL_PATTERN, 2).alias("path"))
    with scratch(pages.sparkSession) as materialize_temp:
        distinct_urls = materialize_temp(
            parsed.select("host", "path").filter("host != ''").distinct()
        )
        host_path = F.concat("host", "path")
        tokens = F.array_union(
            _extract_tokens(host_path, _TOKEN_PATTERN), F.array(F.lit(_CATCH_ALL_TOKEN))
        )
        postings = distinct_urls.withColumn("token", F.explode(tokens))
        rule_index = index_rules(rules, postings, materialize_temp)
        best_matches = materialize(
            broadcast_or_salted_join(
                postings, rule_index, ["token"], spread_by=["host", "path"]
            )
            .filter(F.regexp_like(host_path, F.col("regex")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict")
        )
    with_verdicts = broadcast_or_salted_join(
        parsed, best_matches, ["host", "path"], "left"
    ).fillna(default, "verdict")
    return unpack_row(with_verdicts, "host", "path", "rule", "verdict")


def index_rules(
    rules: DataFrame, postings: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return one row per distinct rule, with its `regex` and its least frequent `token` in `postings`."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = materializer(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .select(
            F.concat(host, path).alias("rule"),
            "verdict",
            regex.alias("regex"),
            F.explode_outer(
                _extract_tokens(F.concat_ws("/", host, path), _COMPLETE_TOKEN_PATTERN)
            ).alias("token"),
        )
        .fillna(_CATCH_ALL_TOKEN, "token")
    )
    matched = broadcast_or_salted_join(
        postings.select("token"), rule_tokens.select("token"), ["token"], "left_semi"
    )
    token_counts = materializer(matched.groupBy("token").count())
    with_counts = broadcast_or_salted_join(
        rule_tokens, token_counts, ["token"], "left", spread_by=["rule"]
    )
    rarest_tokens = top_n_per_key(
        with_counts, ["regex", "verdict"], [F.asc_nulls_first("count"), "token"], 1
    )
    return materializer(rarest_tokens.drop("count"))


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
