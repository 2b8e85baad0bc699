"""Bloom filter joins that avoid shuffling documents with no match in the lookup table.

A table of contaminated or near-duplicate documents quickly becomes too large to broadcast, and a
regular join would then shuffle every text. A Bloom filter of its join keys takes two bytes per
key, so it is broadcast instead, and only rows that pass the filter take part in the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import broadcast_or_salted_join, is_broadcastable
from shelfwatch.operators.frames import union_all
from shelfwatch.operators.skew import INPUT_SPLIT, join_dimension
from shelfwatch.sources.files import Materializer, materialize

# Maximum size of the broadcast Bloom filter, in 64-bit words.
MAX_FILTER_WORDS = 1 << 21

_BITS_PER_KEY = 4
# Target and maximum load factors, with false positive rates of about 0.5% and 50% respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 30


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    keep: Materializer = materialize,
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return the same rows as `broadcast_or_salted_join` for inner, left, left_semi or left_anti.

    The Bloom filter is skipped if `lookup_df` can be broadcast or would saturate the filter.
    """
    if (
        is_broadcastable(lookup_df)
        or (n_keys := lookup_df.count()) > max_words * _MOST_KEYS_PER_WORD
    ):
        return broadcast_or_salted_join(df, lookup_df, [join_key], how)
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_words)
    candidates, unmatched = split_by_keys(df, lookup_df, join_key, n_words, keep)
    joined = join_dimension(
        candidates, lookup_df, [join_key], how, spread_by=[INPUT_SPLIT], sample_from=df
    )
    return joined if how in ("inner", "left_semi") else union_all([joined, unmatched])


def split_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    words: int,
    keep: Materializer = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches using a Bloom filter on `join_key`."""
    word_index = F.expr(f"pmod(xxhash64({join_key}), {words:d}L)")
    mask_sql = " | ".join(
        f"shiftleft(1L, pmod(hash({join_key}, {seed}), 64))"
        for seed in range(_BITS_PER_KEY)
    )
    bloom_filter = keep(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({mask_sql}) AS _bits")
        )
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr(f"({mask_sql}) & ~coalesce(_bits, 0L) = 0")
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)
