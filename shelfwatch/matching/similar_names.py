"""Near-duplicate detection for listing names within a brand.

Implements an exact similarity join with prefix and positional filtering (Xiao, Wang, Lin and Yu,
WWW 2008). With each name's grams sorted by ascending frequency, two similar names must share a
gram in their prefixes, so only rare grams are used as join keys. In a large catalogue even those
match by chance, so a bitmap filter on each name's grams prunes most candidates during the join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import fold, jaccard, trigrams
from shelfwatch.operators.frames import prefix_columns
from shelfwatch.operators.skew import block_join, join_dimension
from shelfwatch.sources.files import materialize
from shelfwatch.store.views import deduplicate_items

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]


def find_similar_item_names(
    items: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all same-brand item pairs with a name trigram similarity of at least `threshold`."""
    return find_similar_name_variants(deduplicate_items(items), threshold)


def find_similar_name_variants(
    name_variants: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per pair of similar names, allowing several brands and names per item."""
    item_grams = materialize(
        name_variants.select(
            F.expr("struct(platform_id, item_id) AS item"),
            fold("brand").alias("brand"),
            F.sort_array(trigrams(fold("name"))).alias("grams"),
        ).withColumn("name_key", F.expr("unhex(md5(to_json(struct(brand, grams))))"))
    ).filter("size(grams) > 0")
    # Deduplicate so each gram set is searched once, regardless of how many items share it.
    names = item_grams.drop("item").dropDuplicates(["name_key"])
    duplicate_keys = item_grams.groupBy("name_key").count().filter("count > 1")
    matches = materialize(
        _find_similar_sets(names, threshold).union(
            duplicate_keys.selectExpr("name_key", "name_key", "1D")
        )
    )
    item_name_keys = item_grams.select("name_key", "item")
    return (
        block_join(
            join_dimension(item_name_keys, matches, ["name_key"], spread_by=["item"]),
            prefix_columns(item_name_keys, "other_"),
            ["other_name_key"],
        )
        .filter("if(name_key = other_name_key, item < other_item, item != other_item)")
        .selectExpr(
            "least(item, other_item) low",
            "greatest(item, other_item) high",
            "similarity",
        )
        .selectExpr(
            "low.*",
            "high.platform_id AS other_platform_id",
            "high.item_id AS other_item_id",
            "similarity",
        )
    )


def _build_bitmaps(names: DataFrame) -> DataFrame:
    """Hash each name's grams into a bitmap. `hidden` counts the grams lost to hash collisions."""
    bit_positions = (
        f"transform(grams, gram -> pmod(hash(gram), {64 * len(_BITMAP_COLUMNS)}))"
    )
    word_exprs = (
        f"aggregate(bits, 0L, (word, b) -> word | if(b div 64 = {i}, shiftleft(1L, b % 64), 0L))"
        f" AS {name}"
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    return names.withColumn("bits", F.array_distinct(F.expr(bit_positions))).selectExpr(
        "name_key", "size(grams) - size(bits) AS hidden", *word_exprs
    )


def _find_candidate_pairs(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct gram sets that pass the prefix, positional and bitmap filters."""
    p, q = threshold.as_integer_ratio()
    join_keys = ["brand", "gram"]
    postings = names.selectExpr(
        "name_key", "brand", "size(grams) AS size", "explode(grams) gram"
    )
    bitmaps = _build_bitmaps(names).hint("merge")
    gram_rank = "row_number() OVER (PARTITION BY name_key ORDER BY count, gram)"
    # `rest` counts a name's grams from this position on, an upper bound on the remaining overlap.
    prefixes = materialize(
        join_dimension(
            postings,
            postings.groupBy(*join_keys).count(),
            join_keys,
            spread_by=["name_key"],
        )
        .withColumn("rest", F.expr(f"size + 1L - {gram_rank}"))
        .filter(f"count > 1 AND rest * {q} >= size * {p}L")
        .select(*join_keys, "name_key", "size", "rest")
        .join(bitmaps, "name_key")
    )
    index_prefixes = prefixes.filter(f"rest * {p + q} >= size * {2 * p}L")
    common_bits = " + ".join(
        f"bit_count({word} & other_{word})" for word in _BITMAP_COLUMNS
    )
    max_overlap = (
        f"least(rest, other_rest, {common_bits} + least(hidden, other_hidden))"
    )
    return (
        block_join(
            prefixes, prefix_columns(index_prefixes, "other_", join_keys), join_keys
        )
        .filter("other_size < size OR other_size = size AND other_name_key < name_key")
        .filter(f"{max_overlap} * {p + q} >= (size + other_size) * {p}L")
        .select("name_key", "other_name_key")
        .distinct()
    )


def _find_similar_sets(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `name_key`, `other_name_key` and `similarity` once per similar pair of distinct sets."""
    candidates = materialize(_find_candidate_pairs(names, threshold))
    grams = names.select("name_key", "grams")
    with_grams = join_dimension(
        candidates, grams, ["name_key"], spread_by=["other_name_key"]
    )
    other_grams = prefix_columns(grams, "other_")
    return (
        join_dimension(
            with_grams,
            other_grams,
            ["other_name_key"],
            spread_by=["name_key"],
            sample_from=candidates,
        )
        .select(
            "name_key",
            "other_name_key",
            jaccard("grams", "other_grams").alias("similarity"),
        )
        .filter(F.col("similarity") >= float(threshold))
    )
