"""Exact deduplication with a two-pass Bloom filter, using only built-in Spark functions.

The first pass adds every text's digest to a counting Bloom filter and keeps the counters that
reach two or more. The second pass probes that filter for each row. A row that misses is guaranteed
to be unique and skips the shuffle; only duplicate candidates are shuffled and compared by digest.

Texts are compared after ASCII lowercasing, and null is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import (
    ascii_lower,
    broadcast_or_salted_join,
    pack_row,
    text_or_empty,
    unpack_row,
)
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.ranking import top_n_per_key
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import materialize

# Maximum size of the broadcast filter in 64-bit words, enough for about 30 million duplicated
# texts. Beyond that, false positives send more unique rows to the shuffle but don't affect results.
MAX_FILTER_WORDS = 1 << 21

# Each digest hashes to one block of fifteen 4-bit counters, and to one counter in each third of it.
_PROBES, _CHOICES, _COUNTER_BITS = 3, 5, 4
_COUNTER_MAX = (1 << _COUNTER_BITS) - 1
_LOWEST_BITS = sum(
    1 << _COUNTER_BITS * counter for counter in range(_PROBES * _CHOICES)
)
_COUNTER_CELLS_SQL = " | ".join(
    f"shiftleft(1L, {_COUNTER_BITS} * ({probe * _CHOICES} + pmod(hash(text_sha256, {probe}), {_CHOICES})))"
    for probe in range(_PROBES)
)


def find_exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Rows are grouped by full text and the largest `doc_id` is kept. Duplicate rows each count toward
    `group_size` and get identical results. A null id is kept only if its group has no non-null id.
    Other input columns are ignored, and empty input gives empty output.
    """
    digests = materialize(
        spread(docs.select("doc_id", "text")).select("doc_id", _hash_text())
    )
    unique, candidates = split_duplicate_candidates(digests, max_filter_words)
    groups = materialize(
        candidates.groupBy("text_sha256").agg(
            *exprs("max(doc_id) AS keep_id", "count(*) AS group_size")
        )
    )
    singletons = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return singletons.unionByName(
        broadcast_or_salted_join(candidates, groups, ["text_sha256"])
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate to exactly one row per text, preserving all columns regardless of their names.

    The row with the largest `doc_id` is kept, with nulls last. Ties are broken by a hash of all
    columns, and identical rows are reduced to one. Empty input gives empty output.
    """
    unique, candidates = split_duplicate_candidates(
        pack_row(docs, _hash_text()), max_filter_words
    )
    order_by = [
        F.col("row.doc_id").desc_nulls_last(),
        F.xxhash64(F.col("row").cast("string")),
    ]
    return unpack_row(
        unique.unionByName(top_n_per_key(candidates, ["text_sha256"], order_by, 1))
    )


def split_duplicate_candidates(
    df: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique `text_sha256` and duplicate candidates."""
    block_sql = f"pmod(xxhash64(text_sha256), {max(df.count(), 1)}L) AS block"
    with_cells = df.selectExpr("*", block_sql, f"{_COUNTER_CELLS_SQL} AS cells")
    # The final filter needs only one bit per counter, so four blocks are interleaved in each word.
    word_idx = F.expr(f"(block div {_COUNTER_BITS}) % {max_filter_words:d}")
    bit_offset_sql = f"int(block % {_COUNTER_BITS})"
    above_one_sql = " | ".join(
        f"shiftright(try_sum(cells), {shift})" for shift in range(1, _COUNTER_BITS)
    )
    # If a block's counters could have overflowed, treat every counter that was hit as a duplicate.
    duplicate_mask_sql = f"if(count(*) > {_COUNTER_MAX}, bit_or(cells), ({above_one_sql}) & {_LOWEST_BITS}L)"
    bloom_filter = materialize(
        with_cells.groupBy("block")
        .agg(F.expr(f"{duplicate_mask_sql} AS twice"))
        .filter(f"bit_count(twice) >= {_PROBES}")
        .groupBy(word_idx.alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(twice, {bit_offset_sql})) AS bits"))
    )
    probed = with_cells.withColumn("word", word_idx).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    is_candidate = F.expr(
        f"shiftright(coalesce(bits, 0L), {bit_offset_sql}) & cells = cells"
    )
    return probed.filter(~is_candidate).select(df.columns), probed.filter(
        is_candidate
    ).select(df.columns)


def _hash_text() -> Column:
    return F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")
