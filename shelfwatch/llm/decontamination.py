"""Benchmark contamination detection using only built-in Spark functions.

A sliding window with a one-word stride is applied to every document. Each window's SimHash
fingerprint is looked up in an index of benchmark items, and each candidate passage is verified by
its exact weighted containment of the item's shingles. Documents are read once and are not shuffled.

Words are runs of letters and digits, so matching ignores case, punctuation and line breaks. SimHash
features are word bigrams, because common unigrams would make all fingerprints similar.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.columns import (
    broadcast_or_salted_join,
    doc_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from shelfwatch.llm.sieve import bloom_filter_join
from shelfwatch.llm.simhash import HammingIndex, compute_window_fingerprints
from shelfwatch.operators.frames import exprs, union_all
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import Materializer, materialize, scratch

# Maps window width in bigrams to the minimum item length in words. Width 1 is for the shortest
# items and uses unigrams. An edit inside a quote breaks about four or more of its 5-word shingles,
# so a quote that retains three quarters of them still has ten consecutive unchanged words. Wider
# windows would not guarantee that such a quote is detected.
WINDOW_WIDTHS = {1: 1, 3: 4, 5: 6, 7: 9, 9: 13}
# Padding on each side of a passage, as a fraction of the item length, to allow for inserted words.
MARGIN = 0.25
# Fixed-point units per nat. Shingle weights are stored as integers so that their sums are exact.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and index settings for contamination detection.

    Shingles are weighted by inverse item frequency, so shared question templates contribute little.
    A quote always becomes a candidate if it is verbatim or has one unchanged window (at most ten
    words); otherwise it needs a window within the index's Hamming radius. A benchmark whose index
    exceeds `max_index_rows` is searched in multiple passes of that size, and the compact layout is
    used if that would take more than `max_passes`. Neither setting affects the results.
    """

    shingle_words: int = 5
    least_similarity: float = 0.75
    index: HammingIndex = HammingIndex()
    max_index_rows: int = 2_000_000
    max_passes: int = 5

    def plan(self, num_fingerprints: int) -> tuple[HammingIndex, int]:
        """Return the index layout to use and the number of passes over the documents."""

        def count_passes(index: HammingIndex) -> int:
            return (
                num_fingerprints * index.rows_per_fingerprint // self.max_index_rows + 1
            )

        index = (
            self.index
            if count_passes(self.index) <= self.max_passes
            else self.index.compact()
        )
        return index, count_passes(index)


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document-item match: `doc_key`, `item_id`, `start_word`, `similarity`.

    `similarity` is the fraction of the item's shingle weight in the best passage (the earliest on
    a tie), and `start_word` is zero-based. An item shorter than a shingle is treated as one shingle.
    Documents and items with null or wordless text never match, and duplicate rows count once.
    """
    with scratch(docs.sparkSession) as materialize_temp:
        items = materialize_temp(_prepare_benchmark_items(benchmark))
        passages = _find_candidate_passages(docs, items, config, materialize_temp)
        shingles = _explode_shingles("passage", config.shingle_words)
        passage_shingles = passages.select("doc_key", "item", "start_word", shingles)
        weights = materialize_temp(
            _compute_shingle_weights(items, config.shingle_words, materialize_temp)
        )
        verified = (
            broadcast_or_salted_join(passage_shingles, weights, ["item", "shingle"])
            .distinct()
            .groupBy("doc_key", "item", "item_id", "start_word")
            .agg(F.expr("sum(weight) / max(item_weight) AS similarity"))
            .filter(F.col("similarity") >= config.least_similarity)
        )
        best_start_sql = (
            "max_by(start_word, struct(similarity, -start_word)) AS start_word"
        )
        by_item = verified.groupBy("doc_key", "item_id")
        return materialize(
            by_item.agg(*exprs(best_start_sql, "max(similarity) AS similarity"))
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the closest `item_id` with its `similarity` to every row.

    The full text is searched, and ties go to the smallest item id. Clean, empty and null texts get
    a null `item_id` and similarity 0, as do all texts if the benchmark is empty. Null ids are
    treated like any other id. Duplicate rows get identical results, empty input gives empty output,
    and input columns that share a name with an output column are overwritten.
    """
    closest_item_sql = "min_by(item_id, struct(-similarity, item_id)) AS item_id"
    doc_matches = materialize(
        find_contaminated_passages(docs, benchmark, config)
        .groupBy("doc_key")
        .agg(
            *exprs(
                "count(*) AS n_items", closest_item_sql, "max(similarity) AS similarity"
            )
        )
    )
    flagged = (
        bloom_filter_join(pack_row(docs, doc_key()), doc_matches, "doc_key", "left")
        .fillna(0, ["n_items", "similarity"])
        .withColumn("contaminated", F.col("n_items") > 0)
    )
    return unpack_row(flagged, "contaminated", "n_items", "item_id", "similarity")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that `flag_contamination` would not flag, with their columns unchanged."""
    contaminated_keys = find_contaminated_passages(docs, benchmark, config).select(
        "doc_key"
    )
    return unpack_row(
        bloom_filter_join(
            pack_row(docs, doc_key()), contaminated_keys, "doc_key", "left_anti"
        )
    )


def _hash_words() -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _hash_bigrams() -> Column:
    hashes_sql = "zip_with(words, slice(words, 2, size(words)), (word, next) -> xxhash64(word, next))"
    return F.expr(f"slice({hashes_sql}, 1, greatest(size(words) - 1, 0)) AS pairs")


def _fingerprint_windows(texts: DataFrame, max_width: int) -> DataFrame:
    features = F.expr("if(width = 1, words, pairs)")
    with_features = texts.withColumns({"features": features, "stride": F.lit(1)})
    return compute_window_fingerprints(with_features, max_width)


def _explode_shingles(words_col: str, shingle_words: int) -> Column:
    """Explode a word array into distinct shingle hashes, capping the width at `item_words`."""
    width_sql = f"least({shingle_words:d}, item_words)"
    starts_sql = f"sequence(1, greatest(size({words_col}) - {width_sql} + 1, 1))"
    hashes_sql = (
        f"transform({starts_sql}, n -> xxhash64(slice({words_col}, n, {width_sql})))"
    )
    return F.expr(f"explode(array_distinct({hashes_sql})) AS shingle")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items, add a hash key and window width, and drop wordless items."""
    width_exprs = (
        f"if(size(words) >= {min_words}, {width}, 1)"
        for width, min_words in WINDOW_WIDTHS.items()
    )
    return (
        benchmark.select("item_id", _hash_words())
        .distinct()
        .selectExpr(
            "*",
            "xxhash64(item_id, words) AS item",
            "size(words) AS item_words",
            f"greatest({', '.join(width_exprs)}) AS width",
        )
        .filter("item_words > 0")
    )


def _compute_shingle_weights(
    items: DataFrame, shingle_words: int, materialize_temp: Materializer
) -> DataFrame:
    """Return each item's shingles with their inverse item frequency and the item's total weight."""
    shingles = items.select(
        "item", "item_id", _explode_shingles("words", shingle_words)
    )
    weight = F.ceil(_WEIGHT_SCALE * F.log1p(items.count() / F.count("*"))).alias(
        "weight"
    )
    weighted = broadcast_or_salted_join(
        shingles, materialize_temp(shingles.groupBy("shingle").agg(weight)), ["shingle"]
    )
    return weighted.withColumn(
        "item_weight", F.sum("weight").over(Window.partitionBy("item"))
    )


def _find_candidate_passages(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig,
    materialize_temp: Materializer,
) -> DataFrame:
    """Extract an item-sized `passage` around each window that is a near match for an `item` window."""
    by_width = items.groupBy("width").agg(F.expr("sum(item_words - width + 1)"))
    window_counts = dict(by_width.collect())
    widths = sorted(window_counts) or [1]
    max_width = widths[-1]
    item_windows = materialize_temp(
        _fingerprint_windows(items.select("*", _hash_bigrams()), max_width).selectExpr(
            "width", "fingerprint", "item", "item_words", "start AS offset"
        )
    )
    texts = (
        spread(docs.select("doc_id", "text"))
        .select(doc_key(), _hash_words())
        .select("*", _hash_bigrams())
    )
    doc_windows = _fingerprint_windows(
        texts.withColumn("width", F.explode(F.lit(widths))), max_width
    )
    index, num_passes = config.plan(sum(window_counts.values()))

    def run_search_pass(pass_idx: int) -> DataFrame:
        shard = item_windows.filter(
            f"pmod(xxhash64(item, offset), {num_passes}) = {pass_idx}"
        )
        item_offsets = F.broadcast(shard.withColumnRenamed("fingerprint", "neighbour"))
        margin_sql = f"int(item_words * {MARGIN}D)"
        start_sql = f"greatest(start - offset - {margin_sql}, 0) + 1"
        return (
            index.neighbours(doc_windows, shard)
            .join(item_offsets, ["width", "neighbour"])
            .selectExpr(
                "doc_key",
                "item",
                "item_words",
                "greatest(start - offset, 0) AS start_word",
                f"slice(words, {start_sql}, item_words + 2 * {margin_sql}) AS passage",
            )
        )

    # All windows of a quote yield the same passage, so deduplicate to verify it only once.
    return union_all(map(run_search_pass, range(num_passes))).distinct()
